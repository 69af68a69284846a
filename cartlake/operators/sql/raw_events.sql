-- Every bronze row (origin history) and message (origin new), judged and ranked by arrival.
WITH events (origin, feed, id, first_field, second_field, measure, category, time_text,
             kafka_partition, kafka_offset, arrived_at) AS (
    SELECT 'history', * REPLACE (make_timestamp(epoch_us(ingestion_timestamp)) AS ingestion_timestamp)
    FROM (
        SELECT 'orders', * FROM bronze_orders
        UNION ALL SELECT 'sessions', * FROM bronze_sessions
        UNION ALL SELECT 'inventory', * FROM bronze_inventory
    )
    UNION ALL SELECT 'new', * FROM decoded_messages
)
SELECT *,
       coalesce(
           id IS NOT NULL AND first_field IS NOT NULL AND second_field IS NOT NULL AND measure > 0
           AND CASE feed
               WHEN 'orders' THEN category IN ('placed', 'confirmed', 'shipped', 'delivered', 'cancelled')
               WHEN 'sessions' THEN category IN ('mobile', 'desktop', 'tablet')
               ELSE category IN ('restock', 'sale', 'return', 'adjustment')
           END, false) AS is_valid,
       CASE
           WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?'
               THEN try_cast(time_text AS TIMESTAMP)
           WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'
               THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
       END AS event_time,
       row_number() OVER (
           PARTITION BY feed, origin, id ORDER BY arrived_at, kafka_partition, kafka_offset
       ) AS place_in_origin,
       row_number() OVER (
           PARTITION BY feed, id ORDER BY origin, arrived_at, kafka_partition, kafka_offset
       ) AS place_overall
FROM events
