SELECT kafka_partition AS msg_partition, kafka_offset AS msg_offset,
       order_id, user_id, product_id, amount,
       u.total_orders IS NULL AS is_new_user,
       coalesce(u.total_orders, 0) AS past_orders,
       u.avg_order_value, u.most_used_device, p.cancellation_rate_pct
FROM order_events
LEFT JOIN dim_users u USING (user_id)
LEFT JOIN dim_products p USING (product_id)
WHERE origin = 'new' AND is_valid
