SELECT order_id, user_id, product_id, amount, status,
       timestamp AS order_timestamp,
       timestamp::DATE::TIMESTAMP AS order_date,
       make_date(year(timestamp), month(timestamp), 1)::TIMESTAMP AS order_month,
       hour(timestamp) AS order_hour,
       dayofweek(timestamp) AS order_day_of_week,
       status = 'delivered' AS is_completed,
       status = 'cancelled' AS is_cancelled
FROM clean_orders
