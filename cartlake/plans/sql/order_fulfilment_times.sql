WITH moves AS (
    SELECT status AS from_status,
           lead(status) OVER (PARTITION BY order_id ORDER BY version) AS to_status,
           (epoch_us(valid_to) - epoch_us(valid_from)) / 3600000000 AS hours
    FROM order_status_history
)
SELECT from_status, to_status,
       count(*) AS moves,
       list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_hours,
       list(hours ORDER BY hours)[(95 * count(*) + 99) // 100] AS p95_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
