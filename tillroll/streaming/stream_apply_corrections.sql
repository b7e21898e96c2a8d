SELECT id, change_id, changed_at, change_type = 'delete' AS deleted,
    if(deleted, NULL, date) AS date, if(deleted, NULL, region) AS region,
    if(deleted, NULL, category) AS category, if(deleted, NULL, orders) AS orders,
    if(deleted, NULL, revenue) AS revenue
FROM deciding_changes
