SELECT feed, id AS record_id, kafka_partition, kafka_offset, arrived_at AS ingestion_timestamp,
       CASE
           WHEN id IS NULL THEN 'null_id'
           WHEN place_in_origin > 1 THEN 'duplicate'
           WHEN first_field IS NULL OR second_field IS NULL OR measure IS NULL OR category IS NULL
               THEN 'missing_field'
           WHEN measure <= 0 THEN 'not_positive'
           ELSE 'not_allowed'
       END AS reason
FROM raw_events
WHERE origin = 'history' AND NOT (is_valid AND place_in_origin = 1)
