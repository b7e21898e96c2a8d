WITH regions AS (
    SELECT region, count(*) AS transactions, count(DISTINCT [category]) AS categories,
        coalesce(sum(orders), 0)::BIGINT AS orders, unnest([1, 2, 3])::BIGINT AS load_no
    FROM raw_transactions
    GROUP BY region
)
SELECT load_no, 'sales.raw_transactions' AS table_name, region,
    if(load_no = 1, 'id,date,region,category,orders,revenue',
        'date,region,category,orders,revenue,received_at') AS column_names,
    transactions AS row_count, orders
FROM regions
UNION ALL
SELECT load_no, 'sales.sales_summary', region,
    'region,product_category,total_orders,total_revenue,avg_order_value', categories, orders
FROM regions
