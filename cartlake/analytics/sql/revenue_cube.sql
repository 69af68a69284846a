SELECT date_trunc('month', timestamp)::DATE AS order_month, product_id, status,
       count(*) AS order_count,
       count(DISTINCT user_id) AS buyers,
       sum(exact_amount)::VARCHAR::DOUBLE AS revenue
FROM clean_orders
WHERE timestamp IS NOT NULL AND isfinite(amount)
GROUP BY CUBE (order_month, product_id, status)
HAVING order_count > 0
