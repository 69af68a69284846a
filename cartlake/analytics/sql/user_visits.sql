SELECT user_id,
       min(timestamp) AS visit_start,
       max(timestamp) AS visit_end,
       count(*) AS view_count,
       sum(duration_seconds)::BIGINT AS total_seconds,
       arg_min(page_viewed, position) AS entry_page,
       arg_max(page_viewed, position) AS exit_page,
       arg_min(device, position) AS device
FROM views_in_visits
GROUP BY user_id, visit
