WITH lags AS (
    SELECT region, amount, received_at::DATE - sale_date AS lag,
        count(*) OVER (PARTITION BY region ORDER BY lag) AS so_far,
        count(*) OVER (PARTITION BY region) AS total
    FROM priced
    WHERE sale_date IS NOT NULL
)
SELECT region, count(*) AS row_count, count(*) FILTER (lag < 0) AS early_rows,
    count(*) FILTER (lag > 0) AS late_rows,
    coalesce(sum(amount) FILTER (lag > 0), 0)::DOUBLE AS late_revenue,
    min(lag) FILTER (so_far * 100 >= total * 95) AS p95_lag,
    min(lag) FILTER (so_far * 100 >= total * 99) AS p99_lag, max(lag) AS max_lag
FROM lags
GROUP BY region
