SELECT feed, msg_partition AS kafka_partition,
       count(*) AS row_count,
       count(*) - count(id) AS null_id_rows,
       min(msg_offset) AS min_offset,
       max(msg_offset) AS max_offset
FROM decoded_messages
GROUP BY ALL
