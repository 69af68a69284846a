-- Each message's payload, under names common to all feeds.
WITH field_names (feed, id, first_field, second_field, measure, category) AS (
    VALUES ('orders', 'order_id', 'user_id', 'product_id', 'amount', 'status'),
           ('sessions', 'session_id', 'user_id', 'page_viewed', 'duration_seconds', 'device'),
           ('inventory', 'event_id', 'product_id', 'warehouse_id', 'quantity', 'action')
)
SELECT feed,
       json ->> f.id AS id,
       json ->> f.first_field AS first_field,
       json ->> f.second_field AS second_field,
       CASE
           WHEN feed <> 'orders' THEN
               CASE WHEN json_type(json, f.measure) IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(json ->> f.measure AS INTEGER) END
           WHEN json_type(json, f.measure) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR (json ->> f.measure) IN ('NaN', 'Infinity', '+Infinity', '-Infinity')
               THEN try_cast(json ->> f.measure AS DOUBLE)
       END AS measure,
       json ->> f.category AS category,
       json ->> 'timestamp' AS time_text,
       msg_partition, msg_offset, msg_timestamp
FROM topic_messages JOIN field_names f USING (feed)
