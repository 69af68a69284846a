-- Raw page views under their own column names.
SELECT id AS session_id, first_field AS user_id, second_field AS page_viewed,
       try_cast(measure AS INTEGER) AS duration_seconds, category AS device, event_time AS timestamp,
       time_text, origin, kafka_partition, kafka_offset, arrived_at,
       is_valid, place_in_origin, place_overall
FROM raw_events
WHERE feed = 'sessions'
