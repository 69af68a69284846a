SELECT updated.* EXCLUDE (scope),
       CASE
           WHEN earlier.user_id IS NULL THEN 'inserted'
           WHEN updated.total_orders > earlier.total_orders
                OR updated.total_sessions > earlier.total_sessions THEN 'updated'
           ELSE 'kept'
       END AS outcome
FROM user_summaries updated LEFT JOIN dim_users earlier ON earlier.user_id = updated.user_id
WHERE updated.scope = 'both'
