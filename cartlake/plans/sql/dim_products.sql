WITH sums AS (
    SELECT product_id, count(*) AS n, sum(amount) AS revenue, sum(exact_amount) AS exact_revenue,
           count(*) FILTER (status = 'delivered') AS delivered_count,
           count(*) FILTER (status = 'cancelled') AS cancelled_count
    FROM clean_orders GROUP BY product_id
)
SELECT product_id,
       n AS total_orders,
       if(isfinite(revenue), exact_revenue::VARCHAR::DOUBLE, revenue) AS total_revenue,
       if(isfinite(revenue), ((floor(200 * exact_revenue)::HUGEINT + n) // (2 * n)) / 100, revenue)
           AS avg_order_value,
       delivered_count,
       cancelled_count,
       ((20000 * cancelled_count + n) // (2 * n)) / 100 AS cancellation_rate_pct
FROM sums
