-- Without file_count, which depends on the size of the files.
SELECT arrived_at::DATE AS ingestion_date,
       count(*) AS row_count,
       count(DISTINCT session_id) AS distinct_ids,
       coalesce(sum(duration_seconds), 0)::BIGINT AS total_seconds
FROM view_events
WHERE origin = 'history'
GROUP BY ALL
