SELECT id, date, region, category, orders, revenue, 'kept' AS origin
FROM raw_transactions ANTI JOIN deciding_changes USING (id)
UNION ALL
SELECT id, date, region, category, orders, revenue,
    if(id IN (SELECT id FROM raw_transactions), 'updated', 'inserted')
FROM deciding_changes
WHERE change_type = 'upsert'
