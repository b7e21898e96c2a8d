WITH RECURSIVE job_sizes AS (
    SELECT repo_id, job_name, count(*) AS job_size FROM task_definitions GROUP BY ALL
),
walks (repo_id, job_name, execution_id, needs, steps, cause) AS (
    SELECT repo_id, job_name, execution_id, task_name, 0::BIGINT, task_name
    FROM task_runs
    WHERE execution_id IS NOT NULL AND job_name IS NOT NULL AND task_name IS NOT NULL
    GROUP BY repo_id, job_name, execution_id, task_name
    HAVING bool_or(status = 'failed') AND NOT bool_or(status = 'success')
    UNION
    SELECT repo_id, job_name, execution_id, task_name, steps + 1, cause
    FROM walks JOIN task_needs USING (repo_id, job_name, needs)
    JOIN job_sizes USING (repo_id, job_name)
    WHERE steps < job_size
)
SELECT repo_id, job_name, execution_id, needs AS task_name, steps AS distance, cause
FROM walks
QUALIFY row_number() OVER (
    PARTITION BY repo_id, job_name, execution_id, needs ORDER BY steps, cause) = 1
