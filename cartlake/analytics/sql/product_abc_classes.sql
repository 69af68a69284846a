WITH ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(exact) OVER best_first AS so_far,
           sum(exact) OVER () AS total
    FROM (SELECT product_id, sum(rounded_amount) AS exact FROM clean_orders WHERE isfinite(amount) GROUP BY ALL)
    WINDOW best_first AS (ORDER BY exact DESC, product_id)
)
SELECT product_id, exact::DOUBLE AS revenue, place,
       so_far::DOUBLE / nullif(total::DOUBLE, 0) AS cumulative_share,
       CASE
           WHEN 100 * (so_far - exact) < 80 * total THEN 'A'
           WHEN 100 * (so_far - exact) < 95 * total THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM ranked
