WITH days AS (
    SELECT timestamp::DATE AS order_date,
           count(*) AS order_count,
           count(DISTINCT user_id) AS buyers,
           count(*) FILTER (status = 'cancelled') AS cancelled_count,
           sum(exact_amount) AS total,
           coalesce(sum(exact_amount) FILTER (status = 'delivered'), 0) AS delivered
    FROM clean_orders
    WHERE timestamp IS NOT NULL AND isfinite(amount)
    GROUP BY ALL
)
SELECT order_date, order_count, buyers, cancelled_count,
       total::VARCHAR::DOUBLE AS revenue,
       delivered::VARCHAR::DOUBLE AS delivered_revenue,
       (SELECT sum(total) FROM days p WHERE d.order_date - p.order_date BETWEEN 0 AND 6)::VARCHAR::DOUBLE
           AS revenue_7d,
       (SELECT total FROM days p WHERE d.order_date - p.order_date = 7)::VARCHAR::DOUBLE
           AS revenue_week_before
FROM days d
