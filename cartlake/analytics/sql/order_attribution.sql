SELECT o.order_id, o.user_id, o.timestamp AS order_timestamp,
       v.session_id, v.page_viewed, v.device, v.timestamp AS view_timestamp
FROM clean_orders o
LEFT JOIN clean_views v
    ON v.user_id = o.user_id AND v.timestamp BETWEEN o.timestamp - INTERVAL 24 HOUR AND o.timestamp
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY v.timestamp DESC, v.session_id DESC) = 1
