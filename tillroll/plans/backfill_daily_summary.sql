SELECT sale_date, region, category AS product_category, count(*) AS row_count,
    sum(orders)::BIGINT AS total_orders, sum(amount)::DOUBLE AS total_revenue,
    round(((sum(amount) * 10000)::HUGEINT // nullif(sum(orders), 0))::BIGINT * 0.0001, 2)::DOUBLE
        AS avg_order_value
FROM priced
WHERE sale_date IS NOT NULL
GROUP BY sale_date, region, category
