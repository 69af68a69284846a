-- Without processed_timestamp, which is the wall clock.
SELECT session_id, user_id, page_viewed, duration_seconds, device, timestamp FROM clean_views
