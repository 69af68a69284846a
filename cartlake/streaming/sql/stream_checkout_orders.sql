WITH checkouts AS (
    SELECT * FROM view_events WHERE origin = 'new' AND is_valid AND page_viewed = 'checkout'
)
SELECT o.kafka_partition AS msg_partition, o.kafka_offset AS msg_offset, o.order_id, o.user_id,
       o.timestamp AS order_timestamp, c.session_id, c.device, c.timestamp AS checkout_timestamp
FROM order_events o
LEFT JOIN checkouts c
    ON c.user_id = o.user_id AND c.timestamp BETWEEN o.timestamp - INTERVAL 30 MINUTE AND o.timestamp
WHERE o.origin = 'new' AND o.is_valid AND o.timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY o.kafka_partition, o.kafka_offset
    ORDER BY c.timestamp DESC, c.kafka_partition DESC, c.kafka_offset DESC
) = 1
