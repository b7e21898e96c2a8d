WITH covered AS (
    SELECT DISTINCT region, sale_date FROM priced WHERE region IS NOT NULL AND sale_date IS NOT NULL
),
expected AS (
    SELECT region, unnest(generate_series(
        min(sale_date), (SELECT max(sale_date) FROM covered), INTERVAL 1 DAY))::DATE AS sale_date
    FROM covered GROUP BY region
),
uncovered AS (
    SELECT *, sale_date - (row_number() OVER (PARTITION BY region ORDER BY sale_date))::INT AS run
    FROM (FROM expected EXCEPT FROM covered)
)
SELECT region, min(sale_date) AS gap_start, max(sale_date) AS gap_end, count(*) AS gap_days,
    max(sale_date) = (SELECT max(sale_date) FROM covered) AS ongoing
FROM uncovered
GROUP BY region, run
