WITH rules (feed, column_name, rule_names) AS (
    VALUES ('orders', 'order_id', ['unique', 'not_null']),
           ('orders', 'user_id', ['not_null']),
           ('orders', 'amount', ['not_null']),
           ('orders', 'status', ['accepted_values']),
           ('sessions', 'session_id', ['unique', 'not_null']),
           ('sessions', 'user_id', ['not_null']),
           ('inventory', 'event_id', ['unique', 'not_null']),
           ('inventory', 'product_id', ['not_null'])
), violations AS (
    SELECT feed, 'unique' AS rule, NULL AS column_name FROM check_unique
    UNION ALL SELECT feed, 'not_null', column_name FROM check_not_null
    UNION ALL SELECT feed, 'accepted_values', column_name FROM check_accepted_values
)
SELECT 'bronze_' || r.feed AS model, r.column_name, r.rule,
       count(v.rule) AS failures,
       count(v.rule) = 0 AS passed
FROM (SELECT feed, column_name, unnest(rule_names) AS rule FROM rules) r
LEFT JOIN violations v
    ON v.feed = r.feed AND v.rule = r.rule AND coalesce(v.column_name = r.column_name, true)
GROUP BY ALL
