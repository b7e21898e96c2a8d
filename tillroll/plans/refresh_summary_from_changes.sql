WITH corrected AS (
    SELECT region, category, orders, amount FROM priced ANTI JOIN deciding_changes USING (id)
    UNION ALL
    SELECT region, category, orders, amount FROM deciding_changes WHERE change_type = 'upsert'
),
earlier AS (SELECT region, category, sum(amount) AS revenue FROM priced GROUP BY ALL)
SELECT c.region, c.category AS product_category, count(*) AS row_count,
    sum(orders)::BIGINT AS total_orders, sum(amount)::DOUBLE AS total_revenue,
    round(((sum(amount) * 10000)::HUGEINT // nullif(sum(orders), 0))::BIGINT * 0.0001, 2)::DOUBLE
        AS avg_order_value,
    (coalesce(sum(amount), 0) - coalesce(max(e.revenue), 0))::DOUBLE AS revenue_change
FROM corrected c
LEFT JOIN earlier e
    ON c.region IS NOT DISTINCT FROM e.region AND c.category IS NOT DISTINCT FROM e.category
GROUP BY c.region, c.category
