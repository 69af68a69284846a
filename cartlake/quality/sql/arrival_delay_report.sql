WITH days AS (
    SELECT feed, arrived_at::DATE AS ingestion_date,
           count(*) AS row_count,
           count(*) - count(delay) AS undated_rows,
           count(*) FILTER (delay < 0) AS early_rows,
           count(*) FILTER (delay > 3600) AS late_rows,
           count(delay) AS n,
           list(delay ORDER BY delay NULLS LAST) AS delays
    FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(event_time)) / 1000000 AS delay FROM raw_events)
    WHERE origin = 'history'
    GROUP BY ALL
)
SELECT * EXCLUDE (n, delays),
       delays[(n + 1) // 2] AS p50_seconds,
       delays[(95 * n + 99) // 100] AS p95_seconds,
       delays[n] AS max_seconds
FROM days
