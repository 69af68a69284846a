WITH days AS (
    SELECT *, min(stock_date) FILTER (closing_balance > 0) OVER (
               PARTITION BY product_id, warehouse_id ORDER BY stock_date DESC
           ) AS end_date
    FROM daily_stock_balance
)
SELECT product_id, warehouse_id, min(stock_date) AS start_date, end_date,
       (end_date - start_date)::INTEGER AS days_out,
       min(closing_balance) AS lowest_balance
FROM days
WHERE closing_balance <= 0
GROUP BY product_id, warehouse_id, end_date
