SELECT * FROM view_events WHERE origin = 'history' AND place_in_origin = 1 AND is_valid
