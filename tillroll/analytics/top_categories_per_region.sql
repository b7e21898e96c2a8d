WITH ranked AS (
    SELECT region, month, category, sum(orders)::BIGINT AS orders, sum(amount)::DOUBLE AS revenue,
        row_number() OVER (PARTITION BY region, month ORDER BY sum(amount) DESC, category)
            AS position,
        strftime(min(sale_date) - INTERVAL 1 MONTH, '%Y-%m') AS month_before
    FROM valid_sales
    GROUP BY region, month, category
)
SELECT r.region, r.month, r.position, r.category, r.orders, r.revenue,
    p.position AS previous_position
FROM ranked r
LEFT JOIN ranked p ON p.region = r.region AND p.category = r.category AND p.month = r.month_before
WHERE r.position <= 3
