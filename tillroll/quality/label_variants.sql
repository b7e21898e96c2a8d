WITH spellings AS (
    SELECT field, label, lower(trim(nfc_normalize(label), ' ')) AS folded, count(*) AS row_count
    FROM (
        SELECT 'region' AS field, region AS label FROM priced
        UNION ALL SELECT 'category', category FROM priced
    )
    WHERE label IS NOT NULL
    GROUP BY field, label
)
SELECT *, first_value(label) OVER (PARTITION BY field, folded ORDER BY row_count DESC, label)
    AS preferred
FROM spellings
QUALIFY count(*) OVER (PARTITION BY field, folded) > 1
