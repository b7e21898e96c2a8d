SELECT id, date, region, category, orders, revenue FROM raw_transactions
