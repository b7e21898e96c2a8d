WITH months AS (
    SELECT region, month, date_trunc('month', sale_date) AS start, sum(amount) AS amount
    FROM valid_sales GROUP BY ALL
)
SELECT r.region, r.month, r.amount::DOUBLE AS revenue,
    m.amount::DOUBLE AS prior_month_revenue, y.amount::DOUBLE AS prior_year_revenue,
    CASE WHEN m.amount > 0 THEN (r.amount - m.amount)::DOUBLE / m.amount::DOUBLE END
        AS month_growth,
    CASE WHEN y.amount > 0 THEN (r.amount - y.amount)::DOUBLE / y.amount::DOUBLE END AS year_growth
FROM months r
LEFT JOIN months m ON m.region = r.region AND m.start = r.start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.region = r.region AND y.start = r.start - INTERVAL 1 YEAR
