WITH outputs (task_name, first_attempt, stored_rows) AS (
    SELECT 'extract', 1, count(*) FROM priced
    UNION ALL SELECT 'transform', 2, count(*) FROM (SELECT DISTINCT region, category FROM priced)
    UNION ALL SELECT 'visualize', 2, count(*) FROM ranked_regions
)
SELECT attempt::BIGINT AS attempt, task_name, outcome,
    CASE WHEN attempt >= first_attempt THEN stored_rows END AS stored_rows,
    CASE WHEN attempt >= first_attempt
        THEN (SELECT coalesce(sum(orders), 0)::BIGINT FROM priced) END AS stored_orders
FROM (VALUES
    (1, 'extract', 'success'), (1, 'transform', 'failed'), (1, 'visualize', 'blocked'),
    (2, 'extract', 'skipped'), (2, 'transform', 'success'), (2, 'visualize', 'success'),
    (3, 'extract', 'skipped'), (3, 'transform', 'skipped'), (3, 'visualize', 'success')
) AS attempts (attempt, task_name, outcome)
JOIN outputs USING (task_name)
