WITH valid_copies AS (
    SELECT * FROM raw_events
    WHERE origin = 'history' AND is_valid
    QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY place_in_origin) = 1
)
SELECT v.feed, record_id, reason, v.kafka_partition, v.kafka_offset, v.arrived_at AS ingestion_timestamp
FROM valid_copies v JOIN quarantine_rejected_rows q ON q.feed = v.feed AND q.record_id = v.id
WHERE reason <> 'duplicate'
