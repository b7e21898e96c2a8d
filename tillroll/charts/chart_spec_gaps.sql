WITH listed AS (
    SELECT publish_id, generate_subscripts(charts, 1) AS position, unnest(charts) AS chart
    FROM payload_charts
),
required (chart_type, field) AS (
    SELECT unnest(['bar', 'line', 'pie']), field
    FROM (SELECT unnest(['data', 'xKey', 'series']) AS field)
    UNION ALL VALUES ('table', 'data'), ('metric', 'value')
)
SELECT publish_id, position, coalesce(field, 'type') AS missing_field, chart_type
FROM listed LEFT JOIN required ON chart_type = (chart ->> 'type')
WHERE field IS NULL OR (chart ->> field) IS NULL
UNION ALL
SELECT publish_id, 0, 'payload', NULL FROM payload_charts WHERE charts IS NULL
