WITH fields AS (
    SELECT layout, file_name, objects, entry.key AS field_name,
        CASE entry.type
            WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number'
            WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' ELSE lower(entry.type)
        END AS json_type
    FROM (
        SELECT *, count(*) OVER (PARTITION BY layout) AS objects
        FROM json_lines WHERE json_type(doc) = 'OBJECT'
    ), LATERAL json_each(doc) AS entry
)
SELECT layout, field_name, json_type, count(*) AS line_count,
    count(DISTINCT file_name) AS file_count,
    count(*) / max(objects) AS share,
    field_name IN ('id', 'date', 'region', 'category', 'orders', 'revenue')
        OR layout <> 1 AND field_name IN ('channel', 'discount') AS declared
FROM fields
GROUP BY layout, field_name, json_type
