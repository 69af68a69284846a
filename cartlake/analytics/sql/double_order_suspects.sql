SELECT order_id, lag(order_id) OVER alike AS previous_order_id, user_id, product_id, amount,
       (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER alike)) / 1000000 AS gap_seconds
FROM clean_orders
WHERE timestamp IS NOT NULL AND isfinite(amount)
WINDOW alike AS (PARTITION BY user_id, product_id, amount ORDER BY timestamp, order_id)
QUALIFY gap_seconds <= 600
