SELECT * RENAME (timestamp AS inventory_timestamp) FROM silver_inventory
