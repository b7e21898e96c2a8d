SELECT position, region AS x, 'revenue' AS series_key, 'Revenue ($)' AS series_label,
    '#3b82f6' AS color, revenue::DOUBLE AS y
FROM ranked_regions
UNION ALL
SELECT position, region, 'orders', 'Orders', '#10b981', orders::DOUBLE FROM ranked_regions
