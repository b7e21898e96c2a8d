SELECT line_id, id, date, region, category, orders, revenue,
    if(layout = 1, NULL, channel) AS channel, if(layout = 1, NULL, discount) AS discount
FROM typed_json_lines
WHERE json_type(doc) = 'OBJECT'
