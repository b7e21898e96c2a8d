SELECT row_number() OVER (ORDER BY left(date, 7)) AS position, left(date, 7) AS month,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM priced
WHERE sale_date IS NOT NULL
GROUP BY left(date, 7)
