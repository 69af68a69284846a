WITH dormant AS (
    SELECT user_id
    FROM (
        SELECT user_id, ingestion_timestamp FROM bronze_orders
        UNION ALL SELECT user_id, ingestion_timestamp FROM bronze_sessions
    )
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING epoch_us(max(ingestion_timestamp)) < epoch_us(TIMESTAMP '2025-12-23')
), stored_rows AS (
    SELECT *, coalesce(user_id IN (SELECT user_id FROM dormant), false) AS goes
    FROM (
        SELECT 'bronze_orders' AS table_name, user_id FROM bronze_orders
        UNION ALL SELECT 'bronze_sessions', user_id FROM bronze_sessions
        UNION ALL SELECT 'silver_orders', user_id FROM clean_orders
        UNION ALL SELECT 'silver_sessions', user_id FROM clean_views
        UNION ALL SELECT 'fact_orders', user_id FROM clean_orders
        UNION ALL SELECT 'dim_users', user_id FROM dim_users
    )
)
SELECT table_name, count(goes) AS rows_before, count(*) FILTER (goes) AS rows_deleted,
       count(*) FILTER (NOT goes) AS rows_after,
       count(DISTINCT user_id) FILTER (goes) AS users_deleted,
       count(DISTINCT user_id) FILTER (NOT goes) AS users_after
FROM (
    VALUES ('bronze_orders'), ('bronze_sessions'), ('silver_orders'), ('silver_sessions'),
           ('fact_orders'), ('dim_users')
) AS names (table_name)
LEFT JOIN stored_rows USING (table_name)
GROUP BY table_name
