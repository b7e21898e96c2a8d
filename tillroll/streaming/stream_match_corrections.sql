SELECT id, change_id, change_type, t.region, received_at, changed_at,
    t.amount::DOUBLE AS old_revenue,
    new_amount::DOUBLE AS new_revenue,
    (coalesce(new_amount, 0)::DECIMAL(30, 4) - coalesce(t.amount, 0))::DOUBLE AS revenue_change
FROM priced t
JOIN (
    SELECT *, if(change_type = 'upsert', amount, NULL) AS new_amount FROM effective_changes
) USING (id)
WHERE changed_at BETWEEN received_at AND received_at + INTERVAL 168 HOUR
