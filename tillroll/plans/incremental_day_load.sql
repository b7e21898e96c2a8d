SELECT received_at::DATE AS load_day, id, date, region, category, orders, revenue, received_at
FROM raw_transactions
WHERE received_at::DATE BETWEEN DATE '2024-11-28' AND DATE '2024-11-30'
