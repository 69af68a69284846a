WITH stored_columns AS (
    SELECT 'orders' AS table_name, row_number() OVER () AS position, * FROM (DESCRIBE bronze_orders)
    UNION ALL SELECT 'sessions', row_number() OVER (), * FROM (DESCRIBE bronze_sessions)
    UNION ALL SELECT 'inventory', row_number() OVER (), * FROM (DESCRIBE bronze_inventory)
)
SELECT table_name,
       (SELECT count(*) FROM raw_events WHERE origin = 'history' AND feed = table_name) AS row_count,
       count(*)::INTEGER AS column_count,
       string_agg(column_name, ', ' ORDER BY position) AS column_names,
       string_agg(CASE column_type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'INTEGER' THEN 'int'
           ELSE lower(split_part(column_type, ' ', 1))
       END, ', ' ORDER BY position) AS column_types
FROM stored_columns
GROUP BY table_name
