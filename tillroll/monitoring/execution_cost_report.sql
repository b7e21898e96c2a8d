SELECT repo_id, coalesce(execution_id, 'local-run') AS execution_id, count(*) AS attempts,
    count(*) FILTER (status = 'failed') AS failed_attempts, count(DISTINCT task_name) AS task_count,
    min(started_at) AS first_started_at,
    if(count(finished_at) = count(*), max(finished_at), NULL) AS last_finished_at,
    coalesce(sum(epoch_us(finished_at) - epoch_us(started_at))
        FILTER (finished_at >= started_at), 0) / 1e6 AS busy_seconds,
    coalesce(sum(cost_usd) FILTER (isfinite(cost_usd)), 0) AS cost_usd,
    coalesce(sum(cost_usd) FILTER (isfinite(cost_usd) AND status = 'failed'), 0) AS failed_cost_usd
FROM distinct_runs
GROUP BY 1, 2
