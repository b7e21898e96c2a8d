SELECT DISTINCT id, date, region, category, orders, revenue FROM raw_transactions
WHERE id IS NOT NULL
UNION ALL
SELECT id, date, region, category, orders, revenue FROM raw_transactions WHERE id IS NULL
