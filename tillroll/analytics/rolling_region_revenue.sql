WITH daily AS (
    SELECT region, sale_date, month, sum(amount) AS amount, sum(orders) AS orders
    FROM valid_sales GROUP BY ALL
)
SELECT region, sale_date, amount::DOUBLE AS revenue,
    (sum(amount) OVER one_week)::DOUBLE AS revenue_7d,
    (sum(amount) OVER four_weeks)::DOUBLE AS revenue_28d,
    (sum(amount) OVER (PARTITION BY region, month ORDER BY sale_date))::DOUBLE AS month_to_date,
    (sum(amount) OVER (PARTITION BY region, year(sale_date) ORDER BY sale_date))::DOUBLE
        AS year_to_date,
    round(((sum(amount) OVER four_weeks * 10000)::HUGEINT
        // nullif(sum(orders) OVER four_weeks, 0))::BIGINT * 0.0001, 2)::DOUBLE
        AS avg_order_value_28d
FROM daily
WINDOW one_week AS (PARTITION BY region ORDER BY sale_date RANGE INTERVAL 6 DAY PRECEDING),
    four_weeks AS (PARTITION BY region ORDER BY sale_date RANGE INTERVAL 27 DAY PRECEDING)
