SELECT * EXCLUDE (is_null)
FROM (
    SELECT feed,
           unnest(CASE feed
               WHEN 'orders' THEN ['order_id', 'user_id', 'amount']
               WHEN 'sessions' THEN ['session_id', 'user_id']
               ELSE ['event_id', 'product_id']
           END) AS column_name,
           unnest([id IS NULL, first_field IS NULL, measure IS NULL]) AS is_null,
           kafka_partition, kafka_offset, arrived_at AS ingestion_timestamp
    FROM raw_events WHERE origin = 'history'
)
WHERE is_null AND column_name IS NOT NULL
