SELECT grouping(month, region, category)::INT AS level, month, region, category,
    sum(orders)::BIGINT AS total_orders, sum(amount)::DOUBLE AS total_revenue,
    round(((sum(amount) * 10000)::HUGEINT // nullif(sum(orders), 0))::BIGINT * 0.0001, 2)::DOUBLE
        AS avg_order_value,
    count(DISTINCT region) AS unique_regions
FROM valid_sales
GROUP BY CUBE (month, region, category)
HAVING count(*) > 0
