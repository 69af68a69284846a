WITH lists (feed, column_name, allowed) AS (
    VALUES ('orders', 'status', ['placed', 'confirmed', 'shipped', 'delivered', 'cancelled']),
           ('sessions', 'device', ['mobile', 'desktop', 'tablet']),
           ('inventory', 'action', ['restock', 'sale', 'return', 'adjustment'])
)
SELECT feed, column_name, category AS value, count(*) AS n
FROM raw_events JOIN lists USING (feed)
WHERE origin = 'history' AND NOT list_contains(allowed, category)
GROUP BY ALL
