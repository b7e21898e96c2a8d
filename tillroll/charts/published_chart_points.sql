WITH listed AS (
    SELECT publish_id, generate_subscripts(charts, 1) AS position, unnest(charts) AS chart
    FROM payload_charts
),
points AS (
    SELECT *, generate_subscripts(json_extract(chart, '$.data[*]'), 1) AS point_no,
        unnest(json_extract(chart, '$.data[*]')) AS point
    FROM listed
    WHERE (chart ->> 'type') IN ('bar', 'line', 'pie') AND json_type(chart, 'xKey') = 'VARCHAR'
),
entries AS (
    SELECT *, generate_subscripts(json_extract(chart, '$.series[*]'), 1) AS series_no,
        unnest(json_extract(chart, '$.series[*]')) AS entry
    FROM points
),
pointers AS (
    SELECT * REPLACE (if(json_type(point) = 'OBJECT', point, NULL) AS point),
        if(json_type(entry, 'key') = 'VARCHAR', entry ->> 'key', NULL) AS series_key,
        '/' || replace(replace(chart ->> 'xKey', '~', '~0'), '/', '~1') AS x_path,
        '/' || replace(replace(series_key, '~', '~0'), '/', '~1') AS y_path
    FROM entries
)
SELECT publish_id, position, point_no, series_no, chart ->> 'type' AS chart_type, series_key,
    if(json_type(point, x_path) IN ('VARCHAR', 'BIGINT', 'UBIGINT'), point ->> x_path, NULL) AS x,
    if(json_type(point, y_path) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), point ->> y_path, NULL)::DOUBLE
        AS y
FROM pointers
