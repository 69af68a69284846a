WITH payloads (feed, payload) AS (
    VALUES ('orders', ['order_id', 'user_id', 'product_id', 'amount', 'status']),
           ('sessions', ['session_id', 'user_id', 'page_viewed', 'duration_seconds', 'device']),
           ('inventory', ['event_id', 'product_id', 'warehouse_id', 'quantity', 'action'])
), fields AS (
    SELECT feed, msg_timestamp, unnest(json_keys(json)) AS field_name, unnest(json -> '$.*') AS value
    FROM topic_messages
)
SELECT feed, field_name,
       CASE
           WHEN value::VARCHAR SIMILAR TO '-?\d+' THEN 'integer'
           WHEN json_type(value) = 'DOUBLE' THEN 'float'
           WHEN json_type(value) = 'VARCHAR' THEN 'string'
           ELSE coalesce(lower(json_type(value)), 'null')
       END AS json_type,
       count(*) AS messages,
       min(msg_timestamp) AS first_seen,
       max(msg_timestamp) AS last_seen,
       list_contains(payload || ['timestamp'], field_name) AS declared
FROM fields JOIN payloads USING (feed)
GROUP BY ALL
