-- The user summary over the history, over the messages alone (new) and over both.
WITH events AS (
    SELECT origin AS scope, * FROM raw_events WHERE is_valid AND place_in_origin = 1
    UNION ALL SELECT 'both', * FROM raw_events WHERE is_valid AND place_overall = 1
), buying AS (
    SELECT scope, first_field AS user_id, count(*) AS orders, sum(measure) AS spent,
           sum(try_cast(measure::VARCHAR AS DECIMAL(30, 12))) AS exact_spent
    FROM events WHERE feed = 'orders' GROUP BY ALL
), devices AS (
    SELECT scope, first_field AS user_id, category, count(*) AS views, sum(measure::BIGINT) AS seconds
    FROM events WHERE feed = 'sessions' GROUP BY ALL
), browsing AS (
    SELECT scope, user_id, sum(views)::BIGINT AS views, sum(seconds) AS seconds,
           first(category ORDER BY devices.views DESC, category) AS most_used_device
    FROM devices GROUP BY scope, user_id
)
SELECT scope, user_id,
       coalesce(orders, 0) AS total_orders,
       coalesce(if(isfinite(spent), exact_spent::VARCHAR::DOUBLE, spent), 0) AS total_spent,
       if(isfinite(spent), ((floor(200 * exact_spent)::HUGEINT + orders) // (2 * orders)) / 100, spent)
           AS avg_order_value,
       coalesce(views, 0) AS total_sessions,
       ((200 * seconds + views) // (2 * views)) / 100 AS avg_session_duration,
       most_used_device
FROM buying FULL JOIN browsing USING (scope, user_id)
