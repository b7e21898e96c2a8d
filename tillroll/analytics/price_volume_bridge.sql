WITH yearly AS (
    SELECT region, category, year(sale_date)::INT AS sale_year, sum(orders)::BIGINT AS q,
        sum(amount) AS r
    FROM valid_sales GROUP BY ALL
)
SELECT region, sale_year, sum(r0)::DOUBLE AS prior_revenue, sum(r1)::DOUBLE AS revenue,
    coalesce(sum((q1 - q0) * r0::DOUBLE / q0), 0) AS volume_effect,
    coalesce(sum((r1 * q0 - q1 * r0)::DOUBLE / q0), 0) AS price_effect,
    coalesce(sum(r1) FILTER (q0 IS NULL), 0)::DOUBLE AS gained_revenue,
    coalesce(sum(r0) FILTER (q1 IS NULL), 0)::DOUBLE AS lost_revenue
FROM (SELECT region, category, sale_year, q AS q1, r AS r1 FROM yearly)
FULL JOIN (SELECT region, category, sale_year + 1 AS sale_year, q AS q0, r AS r0 FROM yearly)
    USING (region, category, sale_year)
GROUP BY region, sale_year
HAVING count(q0) > 0 AND count(q1) > 0
