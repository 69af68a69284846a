SELECT feed, date_trunc('hour', arrived_at) AS hour_start,
       count(*) AS messages,
       count(*) - count(id) AS null_id,
       count(id) FILTER (NOT is_valid) AS invalid,
       count(*) FILTER (is_valid AND event_time IS NULL) AS undated,
       20 * count(*) FILTER (NOT is_valid) > count(*) AS alert
FROM raw_events
WHERE origin = 'new'
GROUP BY ALL
