SELECT (row_number() OVER (ORDER BY arrived_at DESC, kafka_partition DESC, kafka_offset DESC))::INTEGER
           AS place,
       order_id, user_id, product_id, amount, status, time_text AS timestamp,
       kafka_partition, kafka_offset, arrived_at AS ingestion_timestamp,
       count(*) OVER () AS total_rows
FROM order_events
WHERE origin = 'history'
QUALIFY place <= 10
