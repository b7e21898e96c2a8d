SELECT region, category, sum(orders)::BIGINT AS estimated_orders,
    (sum(sum(orders)) OVER ())::BIGINT AS all_orders
FROM valid_sales
GROUP BY region, category
QUALIFY sum(orders) * 1000 >= all_orders
