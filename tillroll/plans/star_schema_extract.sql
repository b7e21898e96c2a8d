SELECT o_orderdate::DATE AS sale_date, r_name AS region, p_type AS category,
    count(DISTINCT o_orderkey) AS orders,
    sum(CASE WHEN isfinite(l_extendedprice) AND isfinite(l_discount) THEN
        l_extendedprice::VARCHAR::DECIMAL(19, 2) * (1 - l_discount::VARCHAR::DECIMAL(16, 2))
    END)::DECIMAL(18, 4) AS revenue
FROM lineitem
JOIN part ON l_partkey = p_partkey
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2, 3
