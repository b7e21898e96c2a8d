SELECT sale_date, region, count(*) FILTER (late) AS late_rows,
    max(received_at) FILTER (late) AS last_received_at,
    coalesce(sum(orders) FILTER (NOT late), 0)::BIGINT AS reported_orders,
    coalesce(sum(amount) FILTER (NOT late), 0)::DOUBLE AS reported_revenue,
    sum(orders)::BIGINT AS restated_orders, sum(amount)::DOUBLE AS restated_revenue
FROM (SELECT *, received_at >= sale_date + INTERVAL 26 HOUR AS late FROM valid_sales)
GROUP BY sale_date, region
HAVING late_rows > 0
