WITH priced AS (
    SELECT *,
        TRY_CAST(CASE WHEN isfinite(revenue) THEN revenue END AS DECIMAL(18, 4)) AS amount,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001'
            THEN TRY_CAST(date AS DATE) END AS sale_date
    FROM raw_transactions
),
valid_sales AS (
    SELECT *, left(date, 7) AS month,
        round(((amount::DECIMAL(30, 4) * 10000)::BIGINT // nullif(orders, 0)) * 0.0001, 2)
            AS order_value
    FROM priced
    WHERE region IS NOT NULL AND category IS NOT NULL AND orders > 0
        AND amount IS NOT NULL AND sale_date IS NOT NULL
),
ranked_regions AS (
    SELECT row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, region NULLS LAST) AS position,
        region, coalesce(round(sum(amount), 2), 0) AS revenue,
        coalesce(sum(orders), 0)::BIGINT AS orders
    FROM priced
    GROUP BY region
),
effective_changes AS (
    SELECT DISTINCT *,
        TRY_CAST(CASE WHEN isfinite(revenue) THEN revenue END AS DECIMAL(18, 4)) AS amount
    FROM transaction_changes
    WHERE change_type IN ('upsert', 'delete')
),
deciding_changes AS (
    SELECT * FROM effective_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
),
json_lines AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc
    FROM export_lines
    WHERE file_format = 'json' AND line_text <> ''
),
typed_json_lines AS (
    SELECT line_id, file_name, layout, doc,
        CASE WHEN json_type(doc, 'id') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'id' AS BIGINT) END
            AS id,
        CASE WHEN json_type(doc, 'date') = 'VARCHAR' THEN doc ->> 'date' END AS date,
        CASE WHEN json_type(doc, 'region') = 'VARCHAR' THEN doc ->> 'region' END AS region,
        CASE WHEN json_type(doc, 'category') = 'VARCHAR' THEN doc ->> 'category' END AS category,
        CASE WHEN json_type(doc, 'orders') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'orders' AS BIGINT) END AS orders,
        CASE WHEN json_type(doc, 'revenue') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> 'revenue')::DOUBLE END AS revenue,
        CASE WHEN json_type(doc, 'channel') = 'VARCHAR' THEN doc ->> 'channel' END AS channel,
        CASE WHEN json_type(doc, 'discount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> 'discount')::DOUBLE END AS discount
    FROM json_lines
),
payload_charts AS (
    SELECT *, CASE json_type(doc) WHEN 'OBJECT' THEN [doc] WHEN 'ARRAY' THEN doc -> '$[*]' END
        AS charts
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM chart_payloads)
),
distinct_runs AS (
    SELECT *, CASE WHEN json_valid(result_text) THEN result_text::JSON END AS report
    FROM (SELECT DISTINCT * FROM task_runs)
),
task_outcomes AS (
    SELECT repo_id, job_name, execution_id, task_name, min(started_at) AS started_at,
        count(*) FILTER (status = 'success') AS successes,
        count(*) FILTER (status = 'failed') AS failures,
        min(finished_at) FILTER (status = 'success') AS succeeded_at
    FROM task_runs
    WHERE execution_id IS NOT NULL AND job_name IS NOT NULL AND task_name IS NOT NULL
    GROUP BY repo_id, job_name, execution_id, task_name
),
task_needs AS (
    SELECT DISTINCT * FROM (
        SELECT repo_id, job_name, task_name, unnest(depends_on) AS needs FROM task_definitions
    )
    WHERE needs IS NOT NULL
),
csv_records AS (
    WITH split AS (
        SELECT line_id, file_name,
            regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*)?){6}') AS six_fields,
            [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)]
                    AS fields
        FROM export_lines
        WHERE file_format = 'csv'
            AND line_text NOT IN ('', 'id,date,region,category,orders,revenue')
    ),
    checked AS (
        SELECT line_id, file_name, CASE WHEN six_fields
            AND (fields[1] IS NULL
                OR regexp_full_match(fields[1], '[+-]?\d+')
                    AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL)
            AND (fields[5] IS NULL
                OR regexp_full_match(fields[5], '[+-]?\d+')
                    AND TRY_CAST(fields[5] AS BIGINT) IS NOT NULL)
            AND (fields[6] IS NULL
                OR regexp_full_match(fields[6], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(TRY_CAST(fields[6] AS DOUBLE)))
            THEN fields END AS fields
        FROM split
    )
    SELECT line_id, file_name, if(fields IS NULL, 'malformed', 'loaded') AS status,
        fields[1]::BIGINT AS id, fields[2] AS date, fields[3] AS region, fields[4] AS category,
        fields[5]::BIGINT AS orders, fields[6]::DOUBLE AS revenue
    FROM checked
),
json_records AS (
    WITH checked AS (
        SELECT *, json_type(doc) = 'OBJECT'
            AND (id IS NULL) = ((doc ->> 'id') IS NULL)
            AND (date IS NULL) = ((doc ->> 'date') IS NULL)
            AND (region IS NULL) = ((doc ->> 'region') IS NULL)
            AND (category IS NULL) = ((doc ->> 'category') IS NULL)
            AND (orders IS NULL) = ((doc ->> 'orders') IS NULL)
            AND (revenue IS NULL) = ((doc ->> 'revenue') IS NULL) AS ok
        FROM typed_json_lines
    )
    SELECT line_id, file_name, if(ok, 'loaded', 'malformed') AS status,
        if(ok, id, NULL) AS id, if(ok, date, NULL) AS date, if(ok, region, NULL) AS region,
        if(ok, category, NULL) AS category, if(ok, orders, NULL) AS orders,
        if(ok, revenue, NULL) AS revenue
    FROM checked
)
