WITH reports AS (
    SELECT * FROM order_events
    WHERE origin = 'history' AND is_valid AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, timestamp ORDER BY place_in_origin) = 1
), changes AS (
    SELECT * FROM reports
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY timestamp)
)
SELECT order_id, (row_number() OVER by_time)::INTEGER AS version, status,
       timestamp AS valid_from,
       lead(timestamp) OVER by_time AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW by_time AS (PARTITION BY order_id ORDER BY timestamp)
