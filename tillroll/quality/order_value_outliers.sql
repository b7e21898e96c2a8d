SELECT id, date, region, category, orders, revenue, order_value::DOUBLE AS order_value,
    median::DOUBLE AS category_median, if(order_value > median, 'high', 'low') AS direction
FROM (
    SELECT *, quantile_disc(order_value, 0.5) OVER (PARTITION BY category) AS median
    FROM valid_sales
)
WHERE median > 0 AND (order_value > 10 * median OR order_value * 10 < median)
