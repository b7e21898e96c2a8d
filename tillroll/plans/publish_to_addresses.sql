WITH counts AS (
    SELECT count(DISTINCT [region]) AS regions,
        count(DISTINCT date_trunc('month', sale_date)) AS months
    FROM priced
)
SELECT '/v/' || place || '/sales-dashboard-new' AS url_path, position::BIGINT AS position, type,
    title, CASE points WHEN 'regions' THEN regions WHEN 'months' THEN months END AS point_count
FROM counts, (VALUES
    ('1/production', 1, 'metric', 'Total Revenue', NULL),
    ('1/production', 2, 'metric', 'Total Orders', NULL),
    ('1/production', 3, 'bar', 'Revenue by Region', 'regions'),
    ('1/production', 4, 'table', 'Region Breakdown', 'regions'),
    ('1/development', 1, 'bar', 'Monthly Revenue', 'months'),
    ('2/production', 1, 'bar', 'Monthly Revenue', 'months')
) AS charts (place, position, type, title, points)
