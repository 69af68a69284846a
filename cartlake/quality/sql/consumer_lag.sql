WITH positions AS (
    SELECT *,
           max(kafka_offset) FILTER (origin = 'history') OVER (PARTITION BY feed, kafka_partition)
               AS landed_offset,
           origin = 'new' AND coalesce(kafka_offset > landed_offset, true) AS is_pending
    FROM raw_events
)
SELECT feed, kafka_partition, landed_offset,
       max(kafka_offset) FILTER (origin = 'new') AS end_offset,
       count(*) FILTER (is_pending) AS pending_messages,
       min(arrived_at) FILTER (is_pending) AS oldest_pending,
       min(kafka_offset) FILTER (is_pending) - landed_offset - 1 AS expired_offsets
FROM positions
GROUP BY feed, kafka_partition, landed_offset
