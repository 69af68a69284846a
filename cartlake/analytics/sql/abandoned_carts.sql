WITH visits AS (
    SELECT user_id, min(timestamp) AS visit_start, arg_min(device, position) AS device,
           min(timestamp) FILTER (page_viewed = 'cart') AS first_cart_at,
           max(timestamp) FILTER (page_viewed = 'cart') AS last_cart_at,
           bool_or(page_viewed = 'checkout') AS reached_checkout
    FROM views_in_visits GROUP BY user_id, visit
)
SELECT * EXCLUDE (first_cart_at)
FROM visits v
WHERE first_cart_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM clean_orders o
    WHERE o.user_id = v.user_id AND o.timestamp BETWEEN first_cart_at AND last_cart_at + INTERVAL 24 HOUR
)
