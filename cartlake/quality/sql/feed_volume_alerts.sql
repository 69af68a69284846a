WITH landed AS (
    SELECT feed, date_trunc('hour', arrived_at) AS hour_start, count(*) AS n
    FROM raw_events WHERE origin = 'history' GROUP BY ALL
), hours AS (
    SELECT feed, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM landed GROUP BY feed
)
SELECT feed, hour_start,
       coalesce(n, 0) AS row_count,
       if(count(*) OVER past_week = 7, coalesce(sum(n) OVER past_week, 0) / 7, NULL) AS baseline,
       CASE
           WHEN row_count < baseline / 4 THEN 'drop'
           WHEN row_count > baseline * 4 THEN 'spike'
           ELSE 'ok'
       END AS alert
FROM hours LEFT JOIN landed USING (feed, hour_start)
WINDOW past_week AS (
    PARTITION BY feed, hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
