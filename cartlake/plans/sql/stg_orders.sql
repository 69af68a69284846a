SELECT * RENAME (timestamp AS order_timestamp) FROM silver_orders
