-- Without ingestion_timestamp, which is the wall clock.
SELECT order_id, user_id, product_id, amount, status, time_text AS timestamp,
       kafka_partition, kafka_offset
FROM order_events
WHERE origin = 'new'
