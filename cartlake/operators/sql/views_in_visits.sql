-- Dated clean views, numbered per user (position) and grouped into visits (visit).
SELECT *, sum(opens_visit::INTEGER) OVER (PARTITION BY user_id ORDER BY position) AS visit
FROM (
    SELECT *,
           row_number() OVER by_time AS position,
           coalesce(timestamp > lag(timestamp) OVER by_time + INTERVAL 30 MINUTE, true) AS opens_visit
    FROM clean_views
    WHERE timestamp IS NOT NULL
    WINDOW by_time AS (PARTITION BY user_id ORDER BY timestamp, session_id)
)
