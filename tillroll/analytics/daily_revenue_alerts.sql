WITH daily AS (SELECT region, sale_date, sum(amount) AS amount FROM valid_sales GROUP BY ALL),
judged AS (
    SELECT a.region, a.sale_date + 7 AS sale_date,
        a.amount + b.amount + c.amount + d.amount AS earlier
    FROM daily a
    JOIN daily b ON b.region = a.region AND b.sale_date = a.sale_date - 7
    JOIN daily c ON c.region = a.region AND c.sale_date = a.sale_date - 14
    JOIN daily d ON d.region = a.region AND d.sale_date = a.sale_date - 21
    WHERE a.sale_date + 7 <= (SELECT max(sale_date) FROM daily)
)
SELECT region, sale_date, coalesce(amount, 0)::DOUBLE AS revenue, earlier::DOUBLE / 4 AS baseline,
    CASE WHEN amount * 2 > earlier THEN 'spike'
        WHEN coalesce(amount, 0) * 8 < earlier THEN 'drop' END AS alert
FROM judged LEFT JOIN daily USING (region, sale_date)
WHERE earlier > 0 AND alert IS NOT NULL
