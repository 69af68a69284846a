SELECT session_id, user_id, page_viewed, duration_seconds, device, timestamp
FROM view_events
WHERE origin = 'new' AND place_in_origin = 1 AND is_valid
