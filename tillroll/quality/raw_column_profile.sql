WITH cells (received_at, column_name, whole, number, text) AS (
    SELECT received_at, 'id', id, NULL::DOUBLE, NULL::VARCHAR FROM priced
    UNION ALL SELECT received_at, 'date', NULL, NULL, date FROM priced
    UNION ALL SELECT received_at, 'region', NULL, NULL, region FROM priced
    UNION ALL SELECT received_at, 'category', NULL, NULL, category FROM priced
    UNION ALL SELECT received_at, 'orders', orders, orders, NULL FROM priced
    UNION ALL SELECT received_at, 'revenue', NULL, revenue, NULL FROM priced
)
SELECT strftime(received_at, '%Y-%m') AS month, column_name, count(*) AS row_count,
    count(*) FILTER (whole IS NULL AND number IS NULL AND text IS NULL) AS null_count,
    greatest(count(DISTINCT whole), count(DISTINCT number), count(DISTINCT text)) AS distinct_count,
    count(*) FILTER (trim(text, ' ') = '' OR NOT isfinite(number)) AS odd_count,
    min(number) FILTER (isfinite(number)) AS min_number,
    max(number) FILTER (isfinite(number)) AS max_number,
    max(length(text)) AS max_length
FROM cells
GROUP BY 1, 2
