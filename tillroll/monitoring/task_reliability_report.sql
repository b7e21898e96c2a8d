SELECT repo_id, job_name, task_name, count(*) AS executions,
    count(*) FILTER (successes > 0 AND failures = 0) AS clean,
    count(*) FILTER (successes > 0 AND failures > 0) AS recovered,
    count(*) FILTER (successes = 0 AND failures > 0) AS broken,
    (recovered + broken) / nullif(clean + recovered + broken, 0) AS failure_rate,
    max(epoch_us(succeeded_at) - epoch_us(started_at)) FILTER (succeeded_at >= started_at) / 1e6
        AS longest_seconds
FROM task_outcomes
GROUP BY repo_id, job_name, task_name
