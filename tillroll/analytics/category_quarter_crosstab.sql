SELECT sale_year, category,
    row_number() OVER (PARTITION BY sale_year ORDER BY sum(amount) DESC, category) AS position,
    (sum(amount) FILTER (quarter(sale_date) = 1))::DOUBLE AS q1,
    (sum(amount) FILTER (quarter(sale_date) = 2))::DOUBLE AS q2,
    (sum(amount) FILTER (quarter(sale_date) = 3))::DOUBLE AS q3,
    (sum(amount) FILTER (quarter(sale_date) = 4))::DOUBLE AS q4,
    sum(amount)::DOUBLE AS year_revenue
FROM (SELECT *, year(sale_date)::INT AS sale_year FROM valid_sales)
GROUP BY sale_year, category
