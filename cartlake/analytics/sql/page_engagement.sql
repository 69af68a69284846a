SELECT page_viewed, device,
       count(*) AS view_count,
       count(DISTINCT user_id) AS user_count,
       sum(duration_seconds)::BIGINT AS total_seconds,
       sum(duration_seconds) / count(*) AS avg_seconds,
       list(duration_seconds ORDER BY duration_seconds)[(count(*) + 1) // 2] AS median_seconds
FROM clean_views
GROUP BY ALL
