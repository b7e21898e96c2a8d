SELECT date_trunc('hour', received_at) AS window_start, count(*) AS row_count,
    coalesce(sum(orders), 0)::BIGINT AS orders, coalesce(sum(amount), 0)::DOUBLE AS revenue,
    count(*) FILTER (sale_date IS NULL) AS undated_rows,
    count(*) FILTER (sale_date < received_at::DATE) AS late_rows
FROM priced
GROUP BY 1
