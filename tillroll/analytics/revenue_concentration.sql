WITH pairs AS (
    SELECT region, category, sum(amount) AS amount FROM valid_sales GROUP BY ALL
    HAVING sum(amount) > 0
),
ranked AS (
    SELECT *, row_number() OVER ranking AS position, sum(amount) OVER ranking AS so_far,
        sum(amount) OVER () AS total
    FROM pairs
    WINDOW ranking AS (ORDER BY amount DESC, region, category)
)
SELECT position, region, category, amount::DOUBLE AS revenue,
    so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN (so_far - amount) * 100 < total * 80 THEN 'A'
        WHEN (so_far - amount) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM ranked
