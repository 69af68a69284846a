WITH cells AS (
    SELECT feed, unnest(range(1, 7)) AS position,
           unnest([id, first_field, second_field, (measure + 0)::VARCHAR, category, time_text]) AS text,
           if(isfinite(measure), measure, NULL) AS finite
    FROM raw_events WHERE origin = 'history'
), payloads (feed, payload) AS (
    VALUES ('orders', ['order_id', 'user_id', 'product_id', 'amount', 'status']),
           ('sessions', ['session_id', 'user_id', 'page_viewed', 'duration_seconds', 'device']),
           ('inventory', ['event_id', 'product_id', 'warehouse_id', 'quantity', 'action'])
), listed AS (
    SELECT feed, unnest(range(1, 7)) AS position, unnest(payload || ['timestamp']) AS column_name
    FROM payloads
)
SELECT feed, column_name,
       count(cells.feed) AS row_count,
       count(cells.feed) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       if(position = 4, NULL, count(*) FILTER (text SIMILAR TO ' *')) AS blank_count,
       if(position = 4, NULL, max(length(text)))::INTEGER AS max_length,
       if(position = 4, min(finite), NULL) AS min_number,
       if(position = 4, max(finite), NULL) AS max_number
FROM listed LEFT JOIN cells USING (feed, position)
GROUP BY feed, column_name, position
