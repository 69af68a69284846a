-- Without ingestion_timestamp, which is the wall clock.
SELECT session_id, user_id, page_viewed, duration_seconds, device, time_text AS timestamp,
       kafka_partition, kafka_offset
FROM view_events
WHERE origin = 'new'
