-- Every ordered pair of different products with a common buyer.
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT user_id, product_id FROM clean_orders)
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       a.buyers AS buyers_a, b.buyers AS buyers_b, count(*) AS buyers_both
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id
GROUP BY ALL
