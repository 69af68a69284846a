WITH steps (step, page, pattern, earlier_pattern) AS (
    VALUES (1, 'product_detail', '%1%', '%'),
           (2, 'cart', '%1%2%', '%1%'),
           (3, 'checkout', '%1%2%3%', '%1%2%'),
           (4, 'order_confirmation', '%1%2%3%4%', '%1%2%3%')
), paths AS (
    SELECT arg_min(device, position) AS device, string_agg(coalesce(step, 0), '' ORDER BY position) AS path
    FROM views_in_visits LEFT JOIN steps ON page = page_viewed
    GROUP BY user_id, visit
), devices AS (
    SELECT DISTINCT device, unnest([1, 2, 3, 4]) AS step FROM paths
)
SELECT device, step, page,
       count(*) FILTER (path LIKE pattern) AS visits,
       visits / nullif(count(*) FILTER (path LIKE earlier_pattern), 0) AS step_rate
FROM devices JOIN steps USING (step) JOIN paths USING (device)
GROUP BY device, step, page
