-- Raw stock movements under their own column names, with their effect on stock.
SELECT id AS event_id, first_field AS product_id, second_field AS warehouse_id,
       try_cast(measure AS INTEGER) AS quantity, category AS action, event_time AS timestamp,
       CASE category WHEN 'sale' THEN -1 WHEN 'adjustment' THEN 0 ELSE 1 END
           * try_cast(measure AS BIGINT) AS change,
       time_text, origin, kafka_partition, kafka_offset, arrived_at,
       is_valid, place_in_origin, place_overall
FROM raw_events
WHERE feed = 'inventory'
