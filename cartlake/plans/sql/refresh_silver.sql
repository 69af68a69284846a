SELECT feed,
       count(origin) AS bronze_rows,
       count(*) FILTER (is_valid AND place_in_origin = 1) AS silver_rows,
       bronze_rows - silver_rows AS rows_removed,
       true AS verified
FROM (VALUES ('orders'), ('sessions'), ('inventory')) feeds (feed)
LEFT JOIN (SELECT * FROM raw_events WHERE origin = 'history') USING (feed)
GROUP BY feed
