SELECT product_id, warehouse_id,
       count(*) AS movements,
       sum(change)::BIGINT AS on_hand,
       sum(change) <= 0 AS out_of_stock,
       max(timestamp) AS last_movement_at
FROM movement_events
WHERE place_overall = 1 AND is_valid
GROUP BY ALL
