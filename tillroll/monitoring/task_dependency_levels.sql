WITH RECURSIVE tasks AS (
    SELECT *, count(*) OVER (PARTITION BY repo_id, job_name) AS job_size
    FROM (SELECT DISTINCT repo_id, job_name, task_name FROM task_definitions)
),
-- A walk with as many steps as the job has tasks has met a cycle or an undefined name.
walks (repo_id, job_name, origin, job_size, task_name, steps) AS (
    SELECT repo_id, job_name, task_name, job_size, task_name, 0::BIGINT FROM tasks
    UNION
    SELECT repo_id, job_name, origin, job_size, needs, steps + 1
    FROM walks JOIN task_needs USING (repo_id, job_name, task_name)
    WHERE steps < job_size
),
judged AS (
    SELECT repo_id, job_name, origin, count(*) FILTER (steps = 1) AS dependency_count,
        max(steps) AS longest,
        CASE WHEN bool_or(tasks.job_size IS NULL) THEN 'unknown_dependency'
            WHEN max(steps) = max(walks.job_size) THEN 'cycle' END AS problem
    FROM walks LEFT JOIN tasks USING (repo_id, job_name, task_name)
    GROUP BY repo_id, job_name, origin
)
SELECT repo_id, job_name, origin AS task_name, dependency_count,
    if(problem IS NULL, longest, NULL) AS level, problem
FROM judged
