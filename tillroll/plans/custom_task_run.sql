SELECT region, category, -sum(orders)::BIGINT AS orders, (-sum(amount))::DOUBLE AS revenue
FROM priced
WHERE revenue < 0
GROUP BY region, category
