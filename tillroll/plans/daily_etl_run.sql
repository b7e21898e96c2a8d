SELECT task_name, 'success' AS status, 'local-run' AS execution_id, 'daily_etl' AS job_name,
    'development' AS environment, records_input, records_output,
    total_revenue::DOUBLE AS total_revenue, total_orders::BIGINT AS total_orders, unique_regions
FROM (
    SELECT 'extract', count(*), count(*), NULL, NULL, NULL FROM priced
    UNION ALL
    SELECT 'transform', count(*),
        (SELECT count(*) FROM (SELECT DISTINCT region, category FROM priced)),
        coalesce(sum(amount), 0), coalesce(sum(orders), 0), count(DISTINCT region)
    FROM priced
    UNION ALL
    SELECT 'visualize', count(*), 4, coalesce(sum(revenue), 0)::DECIMAL(38, 4),
        coalesce(sum(orders), 0), NULL
    FROM ranked_regions
) AS tasks (task_name, records_input, records_output, total_revenue, total_orders, unique_regions)
