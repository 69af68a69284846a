SELECT feed, arrived_at::DATE AS ingestion_date,
       count(*) AS bronze_rows,
       count(*) FILTER (id IS NULL) AS null_id_rows,
       count(id) FILTER (place_in_origin > 1) AS duplicate_rows,
       count(id) FILTER (place_in_origin = 1 AND NOT is_valid) AS invalid_rows,
       count(id) FILTER (place_in_origin = 1 AND is_valid) AS silver_rows,
       count(id) FILTER (place_in_origin = 1 AND is_valid AND event_time IS NULL) AS null_time_rows
FROM raw_events
WHERE origin = 'history'
GROUP BY ALL
