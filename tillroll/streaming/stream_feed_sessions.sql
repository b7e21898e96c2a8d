WITH paused AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY region ORDER BY received_at)
        AS pause
    FROM priced
    WHERE region IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 MINUTE)
        OVER (PARTITION BY region ORDER BY received_at) AS session_no
    FROM paused
)
SELECT region, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    count(*) AS row_count, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM numbered
GROUP BY region, session_no
