WITH rules (model, column_name, rule_names) AS (
    VALUES ('stg_orders', 'order_id', ['unique', 'not_null']),
           ('stg_orders', 'user_id', ['not_null']),
           ('stg_orders', 'amount', ['not_null']),
           ('stg_orders', 'status', ['accepted_values']),
           ('stg_sessions', 'session_id', ['unique', 'not_null']),
           ('stg_sessions', 'user_id', ['not_null']),
           ('stg_inventory', 'event_id', ['unique', 'not_null']),
           ('stg_inventory', 'product_id', ['not_null']),
           ('fact_orders', 'order_id', ['unique', 'not_null']),
           ('dim_products', 'product_id', ['unique', 'not_null']),
           ('dim_users', 'user_id', ['unique', 'not_null'])
), model_rows AS (
    SELECT 'stg_orders' AS model, to_json(m) AS fields FROM stg_orders m
    UNION ALL SELECT 'stg_sessions', to_json(m) FROM stg_sessions m
    UNION ALL SELECT 'stg_inventory', to_json(m) FROM stg_inventory m
    UNION ALL SELECT 'fact_orders', to_json(m) FROM fact_orders m
    UNION ALL SELECT 'dim_products', to_json(m) FROM dim_products m
    UNION ALL SELECT 'dim_users', to_json(m) FROM dim_users m
), counted AS (
    SELECT model, column_name, rule, fields ->> column_name AS value, count(fields) AS n
    FROM (SELECT model, column_name, unnest(rule_names) AS rule FROM rules)
    LEFT JOIN model_rows USING (model)
    GROUP BY ALL
)
SELECT model, column_name, rule,
       coalesce(sum(CASE rule
           WHEN 'unique' THEN (value IS NOT NULL AND n > 1)::INTEGER
           WHEN 'not_null' THEN if(value IS NULL, n, 0)
           ELSE (value NOT IN ('placed', 'confirmed', 'shipped', 'delivered', 'cancelled'))::INTEGER
       END), 0)::BIGINT AS failures,
       failures = 0 AS passed
FROM counted
GROUP BY model, column_name, rule
