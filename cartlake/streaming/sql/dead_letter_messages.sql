SELECT feed, msg_partition, msg_offset,
       coalesce(octet_length(msg_value), 0) AS size_bytes,
       CASE WHEN size_bytes = 0 THEN 'empty' WHEN json IS NULL THEN 'not_object' ELSE 'missing_id' END
           AS reason
FROM topic_messages JOIN decoded_messages USING (feed, msg_partition, msg_offset)
WHERE id IS NULL
