SELECT date_trunc('hour', timestamp) AS hour_start, product_id,
       count(*) AS order_count,
       count(*) FILTER (status = 'cancelled') AS cancelled_count,
       coalesce(sum(exact_amount), 0)::VARCHAR::DOUBLE AS revenue
FROM order_events
WHERE origin = 'new' AND place_in_origin = 1 AND is_valid
  AND timestamp BETWEEN arrived_at - INTERVAL 24 HOUR AND arrived_at + INTERVAL 24 HOUR
GROUP BY ALL
