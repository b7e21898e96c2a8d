SELECT category, sum(orders)::BIGINT AS total_orders,
    round(((sum(amount) * 10000)::HUGEINT // nullif(sum(orders), 0))::BIGINT * 0.0001, 2)::DOUBLE
        AS avg_order_value,
    (min(order_value) FILTER (so_far * 100 >= total * 10))::DOUBLE AS p10,
    (min(order_value) FILTER (so_far * 100 >= total * 50))::DOUBLE AS p50,
    (min(order_value) FILTER (so_far * 100 >= total * 90))::DOUBLE AS p90,
    (min(order_value) FILTER (so_far * 100 >= total * 99))::DOUBLE AS p99
FROM (
    SELECT *, sum(orders) OVER (PARTITION BY category ORDER BY order_value) AS so_far,
        sum(orders) OVER (PARTITION BY category) AS total
    FROM valid_sales
)
GROUP BY category
