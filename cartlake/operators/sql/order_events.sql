-- Raw orders under their own column names.
SELECT id AS order_id, first_field AS user_id, second_field AS product_id, measure AS amount,
       category AS status, event_time AS timestamp,
       try_cast(measure::VARCHAR AS DECIMAL(30, 12)) AS exact_amount,
       try_cast(measure::VARCHAR AS DECIMAL(30, 2)) AS rounded_amount,
       time_text, origin, kafka_partition, kafka_offset, arrived_at,
       is_valid, place_in_origin, place_overall
FROM raw_events
WHERE feed = 'orders'
