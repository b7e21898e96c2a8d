WITH last_runs AS (
    SELECT *, if(task_name = 'extract', 'records_extracted', 'records_input') AS field,
        if(json_type(report, field) LIKE '%BIGINT', report ->> field, NULL)::BIGINT AS records
    FROM distinct_runs
    WHERE status = 'success' AND execution_id IS NOT NULL AND task_name IN ('extract', 'transform')
    QUALIFY row_number() OVER (
        PARTITION BY repo_id, execution_id, task_name ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT repo_id, execution_id, max(records) FILTER (task_name = 'extract') AS records_extracted,
    max(records) FILTER (task_name = 'transform') AS records_input,
    records_input - records_extracted AS difference,
    CASE WHEN difference IS NULL THEN 'unknown' WHEN difference = 0 THEN 'match' ELSE 'mismatch' END
        AS verdict
FROM last_runs
GROUP BY repo_id, execution_id
