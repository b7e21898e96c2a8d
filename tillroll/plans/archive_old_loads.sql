SELECT if(received_at < DATE '2025-01-01' - 90, 'archive', 'live') AS tier,
    received_at::DATE AS load_day, count(*) AS row_count,
    coalesce(sum(orders), 0)::BIGINT AS orders, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM priced
GROUP BY ALL
