SELECT change_id, id, count(*) FILTER (change_type = 'upsert') OVER in_order AS version,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
    lead(change_type) OVER in_order AS ended_by,
    lead(change_id) OVER in_order IS NULL AS is_current,
    date, region, category, orders, revenue
FROM effective_changes
WINDOW in_order AS (PARTITION BY id ORDER BY changed_at, change_id)
QUALIFY change_type = 'upsert'
