WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY repo_id, environment, viz_id ORDER BY published_at DESC, publish_id DESC)
            AS age
    FROM payload_charts
)
SELECT repo_id, environment, viz_id, publish_id, published_at,
    concat_ws('/', '/v', repo_id, environment, viz_id) AS url_path,
    len(charts) AS chart_count, age - 1 AS newer_unusable,
    '{"charts":' || if(json_type(doc) = 'ARRAY', payload, '[' || payload || ']') || '}'
        AS document_json
FROM numbered
WHERE len(charts) > 0 AND len([1 FOR chart IN charts IF json_type(chart) = 'OBJECT']) = len(charts)
QUALIFY age = min(age) OVER (PARTITION BY repo_id, environment, viz_id)
