SELECT window_start, page_viewed,
       count(DISTINCT session_id) AS view_count,
       count(DISTINCT user_id) AS user_count
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM view_events
    WHERE origin = 'new' AND is_valid AND timestamp IS NOT NULL
)
GROUP BY ALL
