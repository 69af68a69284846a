-- Without message, whose spacing and number notation are free.
SELECT * REPLACE (replace(strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp)
FROM silver_inventory
