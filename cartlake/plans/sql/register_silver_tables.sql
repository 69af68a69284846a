WITH payloads (table_name, payload, measure_type) AS (
    VALUES ('orders', ['order_id', 'user_id', 'product_id', 'amount', 'status'], 'double'),
           ('sessions', ['session_id', 'user_id', 'page_viewed', 'duration_seconds', 'device'], 'int'),
           ('inventory', ['event_id', 'product_id', 'warehouse_id', 'quantity', 'action'], 'int')
), listed AS (
    SELECT table_name,
           unnest(range(1, 8))::INTEGER AS ordinal,
           unnest(payload || ['timestamp', 'processed_timestamp']) AS column_name,
           unnest(['string', 'string', 'string', measure_type, 'string', 'timestamp', 'timestamp'])
               AS data_type
    FROM payloads
)
SELECT table_name AS feed, ordinal, column_name, data_type,
       row_count - if(column_name = 'timestamp', null_time_rows, 0) AS non_null_rows
FROM listed JOIN export_silver USING (table_name)
