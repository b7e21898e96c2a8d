WITH calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
        AS sale_date
    FROM priced
)
SELECT row_number() OVER (ORDER BY sale_date) AS position, sale_date,
    count(received_at) AS row_count,
    coalesce(sum(orders), 0)::BIGINT AS orders,
    coalesce(round(sum(amount), 2), 0)::DOUBLE AS revenue
FROM calendar LEFT JOIN priced USING (sale_date)
GROUP BY sale_date
