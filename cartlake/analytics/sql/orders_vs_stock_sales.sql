SELECT product_id, date_trunc('week', timestamp)::DATE AS week_start,
       count(order_id) AS order_count,
       count(event_id) AS sale_events,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       order_count - sale_events AS difference,
       CASE WHEN sale_events = 0 THEN 'orders_only' WHEN order_count = 0 THEN 'stock_only' ELSE 'both' END
           AS presence
FROM (SELECT * FROM clean_orders UNION ALL BY NAME SELECT * FROM clean_movements)
WHERE timestamp IS NOT NULL AND (status <> 'cancelled' OR action = 'sale')
GROUP BY product_id, week_start
