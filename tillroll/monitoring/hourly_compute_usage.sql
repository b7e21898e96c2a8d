WITH pieces AS (
    SELECT run_id, coalesce(environment, 'development') AS environment, hour_start,
        epoch_us(greatest(started_at, hour_start)) AS begins,
        epoch_us(least(finished_at, hour_start + INTERVAL 1 HOUR)) AS ends,
        if(isfinite(cost_usd), cost_usd, 0) / (epoch_us(finished_at) - epoch_us(started_at)) AS rate
    FROM (
        SELECT *, unnest(range(date_trunc('hour', started_at), finished_at, INTERVAL 1 HOUR))
            AS hour_start
        FROM distinct_runs
        WHERE finished_at > started_at
    )
)
SELECT environment, hour_start, count(*) AS active_runs,
    max((
        SELECT count(*) FROM pieces AS other
        WHERE other.environment = own.environment AND other.hour_start = own.hour_start
            AND other.begins <= own.begins AND own.begins < other.ends
    )) AS peak_runs,
    sum(ends - begins) / 1e6 AS busy_seconds, sum(rate * (ends - begins)) AS cost_usd
FROM pieces AS own
GROUP BY environment, hour_start
