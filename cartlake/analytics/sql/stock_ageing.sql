WITH movements AS (
    SELECT *,
           sum(greatest(change, 0)) OVER (PARTITION BY product_id, warehouse_id ORDER BY timestamp, event_id)
               AS received,
           sum(greatest(-change, 0)) OVER (PARTITION BY product_id, warehouse_id) AS sold
    FROM clean_movements WHERE timestamp < TIMESTAMP '2026-03-23'
)
SELECT event_id, product_id, warehouse_id, timestamp AS received_at,
       least(quantity, received - sold)::BIGINT AS units_left,
       (DATE '2026-03-23' - timestamp::DATE)::INTEGER AS age_days
FROM movements
WHERE change > 0 AND received > sold
