-- The messages of all topics. json is a message's text if that is a JSON object.
SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS json
FROM (
    SELECT feed, msg_partition, msg_offset, make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp,
           msg_value, try(decode(msg_value)) AS text
    FROM (
        SELECT 'orders' AS feed, * FROM order_messages
        UNION ALL SELECT 'sessions', * FROM session_messages
        UNION ALL SELECT 'inventory', * FROM inventory_messages
    )
)
