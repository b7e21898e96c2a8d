SELECT id, date, region, category, orders, revenue, received_at,
    count(*) OVER same_id AS deliveries,
    count(DISTINCT (date, region, category, orders, revenue)) OVER same_id > 1 AS conflicting
FROM raw_transactions
WHERE id IS NOT NULL
WINDOW same_id AS (PARTITION BY id)
QUALIFY row_number() OVER (same_id
    ORDER BY received_at DESC, revenue DESC NULLS LAST, orders DESC NULLS LAST,
        date DESC NULLS LAST,
        region DESC NULLS LAST, category DESC NULLS LAST) = 1
UNION ALL
SELECT id, date, region, category, orders, revenue, received_at, 1, false
FROM raw_transactions
WHERE id IS NULL
