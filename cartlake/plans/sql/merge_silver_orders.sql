SELECT order_id, user_id, product_id, amount, status, timestamp, origin
FROM order_events
WHERE is_valid AND place_overall = 1
