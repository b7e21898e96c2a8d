WITH fields AS (
    SELECT *,
        if(json_type(report, 'records_extracted') LIKE '%BIGINT',
            report ->> 'records_extracted', NULL)::BIGINT AS records_extracted,
        if(json_type(report, 'records_input') LIKE '%BIGINT',
            report ->> 'records_input', NULL)::BIGINT AS records_input,
        CASE WHEN records_extracted IS NOT NULL THEN 'extract'
            WHEN records_input IS NOT NULL THEN 'transform' END AS kind,
        if(kind = 'transform', '0', NULL) AS no_metric, json_extract(report, 'metrics') AS metrics
    FROM distinct_runs
    WHERE status = 'success'
)
SELECT run_id, repo_id, kind, coalesce(execution_id, 'local-run') AS execution_id,
    coalesce(job_name, 'daily_etl') AS job_name, coalesce(task_name, kind) AS task_name,
    coalesce(environment, 'development') AS environment, records_extracted,
    if(json_type(report, 'table') = 'VARCHAR', report ->> 'table', NULL) AS table_name,
    records_input,
    if(json_type(report, 'records_output') LIKE '%BIGINT',
        report ->> 'records_output', NULL)::BIGINT AS records_output,
    if(json_type(metrics, 'total_revenue') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        metrics ->> 'total_revenue', no_metric)::DOUBLE AS total_revenue,
    if(json_type(metrics, 'total_orders') LIKE '%BIGINT',
        metrics ->> 'total_orders', no_metric)::BIGINT AS total_orders,
    if(json_type(metrics, 'unique_regions') LIKE '%BIGINT',
        metrics ->> 'unique_regions', no_metric)::BIGINT AS unique_regions
FROM fields
WHERE kind IS NOT NULL
