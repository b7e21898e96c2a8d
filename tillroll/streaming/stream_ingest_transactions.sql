SELECT id, sale_date, region, category, orders, revenue, received_at FROM valid_sales
