WITH RECURSIVE closest AS (
    SELECT product_a AS product_id,
           first(product_b ORDER BY buyers_both / (buyers_a + buyers_b - buyers_both) DESC, product_b)
               AS closest_product
    FROM shared_buyers WHERE buyers_both >= 2 GROUP BY ALL
), links (a, b) AS (
    SELECT product_id, closest_product FROM closest
    UNION SELECT closest_product, product_id FROM closest
), relatives (product_id, member) AS (
    SELECT product_id, product_id FROM clean_orders
    UNION SELECT product_id, b FROM relatives JOIN links ON a = member
)
SELECT product_id, closest_product, min(member) AS family_id, count(*) AS family_size
FROM relatives LEFT JOIN closest USING (product_id)
GROUP BY ALL
