WITH months AS (
    SELECT region, category, month, year(sale_date) * 12 + month(sale_date) AS number,
        sum(amount) AS amount
    FROM valid_sales GROUP BY ALL
),
points AS (
    SELECT region, category, min(month) AS first_month, min(number) AS origin,
        unnest(generate_series(min(number), max(number))) AS number
    FROM months GROUP BY region, category
),
fits AS (
    SELECT region, category, first_month, count(*) AS month_count,
        regr_slope(coalesce(amount, 0), number - origin) AS slope,
        regr_intercept(coalesce(amount, 0), number - origin) AS intercept
    FROM points LEFT JOIN months USING (region, category, number)
    GROUP BY region, category, first_month
    HAVING count(*) >= 3
)
SELECT * REPLACE (
    if(abs(slope) < 1e-6, 0, slope) AS slope, if(abs(intercept) < 1e-6, 0, intercept) AS intercept)
FROM fits
