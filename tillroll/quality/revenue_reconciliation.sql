WITH delivered AS (
    SELECT * FROM priced
    QUALIFY id IS NULL OR row_number() OVER (
        PARTITION BY id
        ORDER BY received_at DESC, revenue DESC, orders DESC, date DESC, region DESC, category DESC
    ) = 1
),
corrected AS (
    SELECT date, region, category, orders, amount
    FROM delivered ANTI JOIN deciding_changes USING (id)
    UNION ALL
    SELECT date, region, category, orders, amount FROM deciding_changes WHERE change_type = 'upsert'
),
entries AS (
    SELECT region, amount AS received, 0 AS delivered, 0 AS corrected, false AS valid FROM priced
    UNION ALL
    SELECT region, 0, amount, 0, false FROM delivered
    UNION ALL
    SELECT region, 0, 0, amount,
        region IS NOT NULL AND category IS NOT NULL AND orders > 0 AND date >= '0001'
            AND regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
    FROM corrected
),
totals AS (
    SELECT region, coalesce(sum(received), 0) AS received, coalesce(sum(delivered), 0) AS delivered,
        coalesce(sum(corrected), 0) AS corrected,
        coalesce(sum(corrected) FILTER (valid), 0) AS settled
    FROM entries
    GROUP BY region
)
SELECT region, received::DOUBLE AS received_revenue,
    (received - delivered)::DOUBLE AS repeated_revenue,
    (corrected - delivered)::DOUBLE AS correction_revenue,
    (corrected - settled)::DOUBLE AS rejected_revenue, settled::DOUBLE AS settled_revenue
FROM totals
