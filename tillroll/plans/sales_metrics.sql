SELECT revenue::DOUBLE AS total_revenue, total_orders, unique_regions,
    '$' || if(cents < 0, '-', '') || format('{:,}.{:02d}', abs(cents) // 100, abs(cents) % 100)
        AS revenue_text
FROM (
    SELECT coalesce(sum(amount), 0) AS revenue,
        coalesce(round(sum(amount) * 100), 0)::BIGINT AS cents,
        coalesce(sum(orders), 0)::BIGINT AS total_orders, count(DISTINCT region) AS unique_regions
    FROM priced
)
