SELECT timestamp::DATE AS order_day,
       count(*) FILTER (origin = 'history') AS rows_before,
       count(*) AS rows_after,
       count(*) FILTER (status = 'cancelled') AS cancelled_after,
       bool_or(origin = 'new') AS rewritten
FROM merge_silver_orders
GROUP BY ALL
