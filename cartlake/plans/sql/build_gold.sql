SELECT 'stg_orders' AS model, 'view' AS materialization, count(*) AS row_count,
       count(*) AS orders_covered
FROM clean_orders
UNION ALL SELECT 'stg_sessions', 'view', count(*), NULL FROM clean_views
UNION ALL SELECT 'stg_inventory', 'view', count(*), NULL FROM clean_movements
UNION ALL SELECT 'fact_orders', 'table', count(*), count(*) FROM fact_orders
UNION ALL SELECT 'dim_products', 'table', count(*), coalesce(sum(total_orders), 0)::BIGINT FROM dim_products
UNION ALL SELECT 'dim_users', 'table', count(*), coalesce(sum(total_orders), 0)::BIGINT FROM dim_users
