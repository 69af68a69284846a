-- Without processed_timestamp, which is the wall clock.
SELECT order_id, user_id, product_id, amount, status, timestamp FROM clean_orders
