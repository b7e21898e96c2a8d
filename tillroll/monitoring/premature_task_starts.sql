SELECT task.repo_id, task.job_name, task.execution_id, task.task_name, needs AS dependency,
    task.started_at, needed.succeeded_at AS dependency_succeeded_at
FROM task_outcomes task
JOIN task_needs USING (repo_id, job_name, task_name)
JOIN task_outcomes needed
    ON (needed.repo_id, needed.job_name, needed.execution_id, needed.task_name)
        = (task.repo_id, task.job_name, task.execution_id, needs)
WHERE needs <> task.task_name AND (needed.successes = 0 OR needed.succeeded_at > task.started_at)
