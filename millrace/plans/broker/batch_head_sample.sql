SELECT topic, time_bucket(INTERVAL 120 MILLISECOND, msg_timestamp, TIMESTAMP '1970-01-01') AS slot_start,
       msg_partition, msg_offset, message_text, count(*) OVER (PARTITION BY topic, slot_start) - 1 AS skipped
FROM messages
QUALIFY row_number() OVER (PARTITION BY topic, slot_start ORDER BY msg_partition, msg_offset) = 1
