SELECT id, date, region, category, orders, revenue,
    CASE
        WHEN region IS NULL THEN 'region_null'
        WHEN category IS NULL THEN 'category_null'
        WHEN orders IS NULL THEN 'orders_null'
        WHEN orders <= 0 THEN 'orders_not_positive'
        WHEN revenue IS NULL THEN 'revenue_null'
        WHEN amount IS NULL THEN 'revenue_unusable'
        WHEN sale_date IS NULL THEN 'date_invalid'
    END AS reason
FROM priced
