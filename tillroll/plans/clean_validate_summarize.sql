WITH cleaned AS (
    SELECT nullif(lower(trim(region, ' ')), '') AS region,
        nullif(lower(trim(category, ' ')), '') AS category, trim(date, ' ') AS date, orders, amount
    FROM priced
),
checked AS (
    SELECT *, coalesce(
        region IS NOT NULL AND category IS NOT NULL AND orders > 0 AND amount IS NOT NULL
        AND regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001'
        AND TRY_CAST(date AS DATE) IS NOT NULL, false) AS ok
    FROM cleaned
)
SELECT region, category AS product_category,
    count(*) FILTER (ok) AS accepted_rows, count(*) FILTER (NOT ok) AS rejected_rows,
    (sum(orders) FILTER (ok))::BIGINT AS total_orders,
    (sum(amount) FILTER (ok))::DOUBLE AS total_revenue,
    round(((sum(amount) FILTER (ok) * 10000)::HUGEINT
        // nullif(total_orders, 0))::BIGINT * 0.0001, 2)::DOUBLE AS avg_order_value
FROM checked
GROUP BY region, category
