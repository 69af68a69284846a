SELECT *, buyers_both * (SELECT count(DISTINCT user_id) FROM clean_orders) / (buyers_a * buyers_b) AS lift
FROM shared_buyers
WHERE product_a < product_b AND buyers_both >= 3
