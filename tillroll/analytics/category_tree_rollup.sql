WITH RECURSIVE lineage (node, ancestor, parent, path) AS (
    SELECT category, category, parent_category, [category] FROM category_tree
    UNION ALL
    SELECT node, category, parent_category, list_append(path, category)
    FROM lineage JOIN category_tree ON category = parent
    WHERE NOT list_contains(path, category)
),
roots AS (
    SELECT node AS category, ancestor AS root_category, len(path) - 1 AS depth
    FROM lineage ANTI JOIN category_tree ON category = parent
),
own AS (
    SELECT category AS node, sum(orders) AS orders, sum(amount) AS amount
    FROM valid_sales GROUP BY 1
)
SELECT ancestor AS category, root_category, depth, count(*) AS family_size,
    coalesce(sum(amount) FILTER (node = ancestor), 0)::DOUBLE AS own_revenue,
    coalesce(sum(orders), 0)::BIGINT AS total_orders,
    coalesce(sum(amount), 0)::DOUBLE AS total_revenue
FROM lineage LEFT JOIN own USING (node) LEFT JOIN roots ON roots.category = ancestor
GROUP BY 1, 2, 3
