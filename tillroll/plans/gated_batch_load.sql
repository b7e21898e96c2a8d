WITH batches AS (
    SELECT received_at::DATE AS batch_day, count(*) AS row_count FROM priced GROUP BY 1
),
valid AS (
    SELECT received_at::DATE AS batch_day, count(*) AS valid_rows, sum(amount) AS revenue
    FROM valid_sales GROUP BY 1
)
SELECT batch_day, row_count, row_count - coalesce(valid_rows, 0) AS invalid_rows,
    if(invalid_rows * 10 <= row_count, 'published', 'held') AS decision,
    if(decision = 'published', valid_rows, 0) AS published_rows,
    if(decision = 'published', revenue, 0)::DOUBLE AS published_revenue
FROM batches LEFT JOIN valid USING (batch_day)
