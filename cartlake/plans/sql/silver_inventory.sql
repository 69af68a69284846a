-- Without processed_timestamp, which is the wall clock.
SELECT event_id, product_id, warehouse_id, quantity, action, timestamp FROM clean_movements
