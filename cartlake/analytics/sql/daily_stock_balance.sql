SELECT product_id, warehouse_id, timestamp::DATE AS stock_date,
       sum(if(action = 'restock', quantity, 0))::BIGINT AS restocked,
       sum(if(action = 'sale', quantity, 0))::BIGINT AS sold,
       sum(if(action = 'return', quantity, 0))::BIGINT AS returned,
       sum(if(action = 'adjustment', quantity, 0))::BIGINT AS adjusted,
       (sum(restocked + returned - sold) OVER (PARTITION BY product_id, warehouse_id ORDER BY stock_date))::BIGINT
           AS closing_balance
FROM clean_movements
WHERE timestamp IS NOT NULL
GROUP BY product_id, warehouse_id, stock_date
