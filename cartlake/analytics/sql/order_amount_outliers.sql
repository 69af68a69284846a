WITH quartiles AS (
    SELECT product_id,
           list(rounded_amount ORDER BY rounded_amount)[(count(*) + 3) // 4] AS low,
           list(rounded_amount ORDER BY rounded_amount)[(3 * count(*) + 3) // 4] AS high
    FROM clean_orders WHERE isfinite(amount) GROUP BY product_id
)
SELECT order_id, product_id, rounded_amount::DOUBLE AS amount, low::DOUBLE AS q1, high::DOUBLE AS q3,
       if(rounded_amount > high, 'high', 'low') AS side
FROM clean_orders JOIN quartiles USING (product_id)
WHERE rounded_amount NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
