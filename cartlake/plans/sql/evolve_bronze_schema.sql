SELECT landed.feed, id AS record_id, kafka_partition, kafka_offset,
       CASE landed.feed WHEN 'orders' THEN json ->> 'coupon_code' END AS coupon_code,
       CASE landed.feed WHEN 'sessions' THEN try_cast(json -> '$.app.build' AS INTEGER) END AS app_build,
       CASE landed.feed WHEN 'sessions' THEN try_cast(json -> '$.app.beta' AS BOOLEAN) END AS app_beta,
       CASE landed.feed WHEN 'inventory' THEN try_cast(json -> 'bins' AS INTEGER[]) END AS bins,
       CASE landed.feed WHEN 'inventory' THEN try_cast(json -> 'scanned' AS BOOLEAN) END AS scanned
FROM raw_events AS landed
LEFT JOIN (SELECT *, 'new' AS origin FROM topic_messages) AS sent
    ON (landed.origin, landed.feed, kafka_partition, kafka_offset)
     = (sent.origin, sent.feed, msg_partition, msg_offset)
