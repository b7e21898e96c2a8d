WITH production AS (
    SELECT region, category, sum(orders) AS orders, sum(amount) AS revenue, true AS present
    FROM priced GROUP BY 1, 2
),
development AS (
    SELECT lower(trim(region, ' ')) AS region, lower(trim(category, ' ')) AS category,
        sum(orders) AS orders, sum(amount) AS revenue, true AS present
    FROM priced GROUP BY 1, 2
)
SELECT coalesce(p.region, d.region) AS region, coalesce(p.category, d.category) AS product_category,
    p.orders::BIGINT AS production_orders, p.revenue::DOUBLE AS production_revenue,
    d.orders::BIGINT AS development_orders, d.revenue::DOUBLE AS development_revenue,
    CASE
        WHEN d.present IS NULL THEN 'only_production'
        WHEN p.present IS NULL THEN 'only_development'
        WHEN p.orders IS NOT DISTINCT FROM d.orders
            AND p.revenue IS NOT DISTINCT FROM d.revenue THEN 'same'
        ELSE 'changed'
    END AS verdict
FROM production p
FULL JOIN development d
    ON p.region IS NOT DISTINCT FROM d.region AND p.category IS NOT DISTINCT FROM d.category
