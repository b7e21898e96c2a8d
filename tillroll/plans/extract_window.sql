SELECT event_id, ts, user_id, event_type, value, props,
    '2024-01-15T00:00:00' AS window_start, '2024-01-16T00:00:00' AS window_end
FROM events
WHERE ts::DATE = DATE '2024-01-15'
