WITH field_names (feed, fields) AS (
    VALUES ('orders', ['user_id', 'product_id', 'amount', 'status']),
           ('sessions', ['user_id', 'page_viewed', 'duration_seconds', 'device']),
           ('inventory', ['product_id', 'warehouse_id', 'quantity', 'action'])
)
SELECT feed, id AS record_id,
       count(*) AS copies,
       count(DISTINCT (first_field, second_field, measure, category, time_text)) AS versions,
       concat_ws(',',
           if(count(DISTINCT [first_field]) > 1, fields[1], NULL),
           if(count(DISTINCT [second_field]) > 1, fields[2], NULL),
           if(count(DISTINCT [measure]) > 1, fields[3], NULL),
           if(count(DISTINCT [category]) > 1, fields[4], NULL),
           if(count(DISTINCT [time_text]) > 1, 'timestamp', NULL)
       ) AS differing_columns,
       bool_or(is_valid) AND NOT bool_or(is_valid AND place_in_origin = 1) AS valid_copy_lost
FROM raw_events JOIN field_names USING (feed)
WHERE origin = 'history' AND id IS NOT NULL
GROUP BY feed, id, fields
HAVING versions > 1
