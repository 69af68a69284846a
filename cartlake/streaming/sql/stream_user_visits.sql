WITH views AS (
    SELECT *, coalesce(timestamp > lag(timestamp) OVER by_time + INTERVAL 30 MINUTE, true) AS opens_visit
    FROM view_events
    WHERE origin = 'new' AND is_valid AND timestamp IS NOT NULL
    WINDOW by_time AS (PARTITION BY user_id ORDER BY timestamp)
)
SELECT user_id, min(timestamp) AS visit_start, max(timestamp) AS visit_end,
       count(DISTINCT session_id) AS view_count
FROM (SELECT *, sum(opens_visit::INTEGER) OVER (PARTITION BY user_id ORDER BY timestamp) AS visit FROM views)
GROUP BY user_id, visit
