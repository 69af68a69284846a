SELECT order_id, user_id, product_id, amount, status, timestamp,
       CASE
           WHEN origin = 'history' THEN 'kept'
           WHEN bool_or(origin = 'history') OVER (PARTITION BY order_id) THEN 'updated'
           ELSE 'inserted'
       END AS outcome
FROM order_events
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY timestamp DESC NULLS LAST, origin DESC,
             arrived_at DESC, kafka_partition DESC, kafka_offset DESC
) = 1
