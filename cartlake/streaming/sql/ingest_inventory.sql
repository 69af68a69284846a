-- Without ingestion_timestamp, which is the wall clock.
SELECT event_id, product_id, warehouse_id, quantity, action, time_text AS timestamp,
       kafka_partition, kafka_offset
FROM movement_events
WHERE origin = 'new'
