WITH ranked AS (
    SELECT date_trunc('month', timestamp)::DATE AS order_month, product_id,
           count(*) AS order_count,
           sum(rounded_amount) AS revenue,
           sum(revenue) OVER (PARTITION BY order_month) AS total,
           (row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, product_id))::INTEGER AS place
    FROM clean_orders
    WHERE timestamp IS NOT NULL AND isfinite(amount)
    GROUP BY order_month, product_id
)
SELECT r.order_month, r.place, r.product_id, r.order_count,
       r.revenue::DOUBLE AS revenue,
       r.revenue::DOUBLE / nullif(r.total::DOUBLE, 0) AS revenue_share,
       p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p ON p.product_id = r.product_id AND p.order_month = r.order_month - INTERVAL 1 MONTH
WHERE r.place <= 10
