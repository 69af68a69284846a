WITH buyers AS (
    SELECT user_id,
           (DATE '2026-03-23' - max(timestamp)::DATE)::INTEGER AS recency_days,
           count(*) AS frequency,
           sum(rounded_amount)::DOUBLE AS monetary
    FROM clean_orders
    WHERE timestamp < TIMESTAMP '2026-03-23' AND isfinite(amount)
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
