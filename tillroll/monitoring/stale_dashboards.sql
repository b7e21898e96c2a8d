WITH due AS (
    SELECT repo_id, coalesce(environment, 'development') AS environment, viz_id,
        max(started_at) AS last_run_at
    FROM task_runs JOIN task_definitions USING (repo_id, job_name, task_name)
    WHERE status = 'success' AND viz_id IS NOT NULL
    GROUP BY 1, 2, 3
),
usable AS (
    SELECT * FROM payload_charts
    WHERE len(charts) > 0 AND len([1 FOR c IN charts IF json_type(c) = 'OBJECT']) = len(charts)
)
SELECT repo_id, environment, viz_id, last_run_at, max(published_at) AS published_at
FROM due LEFT JOIN usable USING (repo_id, environment, viz_id)
GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (published_at >= last_run_at) = 0
