SELECT (cell // 24)::INTEGER AS day_of_week,
       (cell % 24)::INTEGER AS hour_of_day,
       count(*) FILTER (feed = 'sessions') AS view_count,
       count(*) FILTER (feed = 'orders') AS order_count,
       count(*) FILTER (feed = 'orders' AND category = 'cancelled') AS cancelled_count,
       order_count / nullif(view_count, 0) AS orders_per_view
FROM range(168) cells (cell)
LEFT JOIN (SELECT * FROM raw_events WHERE origin = 'history' AND is_valid AND place_in_origin = 1)
    ON cell = dayofweek(event_time) * 24 + hour(event_time)
GROUP BY cell
