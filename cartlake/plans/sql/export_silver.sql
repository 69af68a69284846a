-- Without file_count, which depends on the size of the cluster.
SELECT feed AS table_name,
       'silver/' || feed AS relative_path,
       count(id) AS row_count,
       count(id) - count(event_time) AS null_time_rows
FROM (VALUES ('orders'), ('sessions'), ('inventory')) feeds (feed)
LEFT JOIN (
    SELECT * FROM raw_events WHERE origin = 'history' AND is_valid AND place_in_origin = 1
) USING (feed)
GROUP BY feed
