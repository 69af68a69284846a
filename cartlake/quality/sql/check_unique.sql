SELECT feed, id AS value, count(*) AS n
FROM raw_events
WHERE origin = 'history' AND id IS NOT NULL
GROUP BY ALL
HAVING n > 1
