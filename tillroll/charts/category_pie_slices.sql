WITH categories AS (
    SELECT category, sum(amount) AS amount,
        row_number() OVER (ORDER BY category IS NULL, sum(amount) DESC, category) AS place
    FROM priced GROUP BY category HAVING sum(amount) > 0
),
slices AS (
    SELECT if(place <= 9, category, NULL) AS name, min(place) AS position,
        count(*) AS category_count, sum(amount) AS amount
    FROM categories GROUP BY 1
)
SELECT position, coalesce(name, 'Other') AS slice_label, name IS NULL AS is_rest, category_count,
    round(amount, 2)::DOUBLE AS revenue, amount::DOUBLE / (sum(amount) OVER ())::DOUBLE AS share
FROM slices
