WITH steps AS (
    SELECT feed, kafka_partition, kafka_offset,
           greatest(kafka_offset - 1 - lag(kafka_offset) OVER in_order, 0) AS gap
    FROM raw_events
    WHERE origin = 'history'
    WINDOW in_order AS (PARTITION BY feed, kafka_partition ORDER BY kafka_offset)
)
SELECT feed, kafka_partition,
       min(kafka_offset) AS min_offset,
       max(kafka_offset) AS max_offset,
       count(*) AS row_count,
       count(*) - count(DISTINCT kafka_offset) AS repeated_rows,
       count(*) FILTER (gap > 0) AS gap_count,
       sum(gap)::BIGINT AS missing_offsets,
       max(gap) AS longest_gap
FROM steps
GROUP BY ALL
