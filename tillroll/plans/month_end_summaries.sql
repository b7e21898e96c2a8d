WITH months AS (
    SELECT strftime(unnest(generate_series(date_trunc('month', min(moment)), max(moment),
        INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM (
        SELECT received_at AS moment FROM priced UNION ALL SELECT changed_at FROM effective_changes
    )
),
decided AS (
    SELECT * FROM months JOIN effective_changes ON strftime(changed_at, '%Y-%m') <= month
    QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY changed_at DESC, change_id DESC) = 1
),
known AS (
    SELECT month, region, category, orders, amount
    FROM (SELECT * FROM months JOIN priced ON strftime(received_at, '%Y-%m') <= month)
    ANTI JOIN decided USING (month, id)
    UNION ALL
    SELECT month, region, category, orders, amount FROM decided WHERE change_type = 'upsert'
)
SELECT month, region, category AS product_category, count(*) AS row_count,
    sum(orders)::BIGINT AS total_orders, sum(amount)::DOUBLE AS total_revenue
FROM known
GROUP BY ALL
