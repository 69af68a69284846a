SELECT product_id,
       count(order_id) AS total_orders,
       count(DISTINCT warehouse_id) AS warehouses,
       coalesce(sum(change), 0)::BIGINT AS on_hand,
       sum(if(action = 'sale' AND timestamp >= TIMESTAMP '2026-02-23', quantity, 0))::BIGINT AS sold_28d,
       28 * greatest(on_hand, 0) / nullif(sold_28d, 0) AS days_of_cover
FROM (SELECT * FROM clean_orders UNION ALL BY NAME SELECT * FROM clean_movements)
WHERE timestamp < TIMESTAMP '2026-03-23'
GROUP BY product_id
