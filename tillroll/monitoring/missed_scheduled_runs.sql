WITH fields AS (
    SELECT schedule, place, texts[place] AS field,
        [0, 0, 1, 1, 0][place] AS low, [59, 23, 31, 12, 7][place] AS high
    FROM (
        SELECT DISTINCT schedule, regexp_extract_all(schedule, '[^ ]+') AS texts FROM job_schedules
    ), range(1, 6) AS places (place)
    WHERE len(texts) = 5
),
items AS (
    SELECT *, regexp_full_match(item, '\d+|(\*|\d+-\d+)(/\d+)?') AS well_formed,
        coalesce(TRY_CAST(regexp_extract(item, '^\d+') AS DOUBLE), low) AS lowest,
        coalesce(TRY_CAST(regexp_extract(item, '^(\d+-)?(\d+)', 2) AS DOUBLE), high) AS highest,
        coalesce(TRY_CAST(regexp_extract(item, '/(\d+)', 1) AS DOUBLE), 1) AS step
    FROM (SELECT *, unnest(string_split(field, ',')) AS item FROM fields)
),
parsed AS (
    SELECT schedule, bool_and(field NOT LIKE '*%') FILTER (place IN (3, 5)) AS either_day,
        flatten(list([100 * place + n FOR n IN range(60)
            IF n BETWEEN lowest AND highest AND (n - lowest) % greatest(step, 1) = 0])) AS allowed
    FROM items
    GROUP BY schedule
    HAVING bool_and(well_formed AND lowest BETWEEN low AND highest AND highest <= high AND step > 0)
),
held AS (
    SELECT * FROM (
        SELECT *, unnest(range(valid_from, DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS missed_day
        FROM job_schedules
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY repo_id, job_name, missed_day ORDER BY valid_from DESC, schedule_id DESC
    )
)
SELECT repo_id, job_name, missed_day, schedule
FROM held
JOIN parsed USING (schedule)
ANTI JOIN (
    SELECT *, started_at::DATE AS missed_day FROM job_executions WHERE environment = 'production'
) USING (repo_id, job_name, missed_day)
WHERE list_contains(allowed, 400 + month(missed_day))
    AND list_contains(allowed, 300 + day(missed_day))::INT
        + list_has_any(allowed, [500 + dayofweek(missed_day), 500 + isodow(missed_day)])::INT
        >= if(either_day, 1, 2)
