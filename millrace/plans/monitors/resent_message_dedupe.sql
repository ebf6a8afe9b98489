SELECT topic, msg_partition, msg_offset, msg_timestamp AS first_sent_at,
       max(msg_timestamp) OVER same AS last_sent_at, count(*) OVER same AS copies
FROM messages WHERE msg_value IS NOT NULL
WINDOW same AS (PARTITION BY topic, msg_key, msg_value)
QUALIFY row_number() OVER (same ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
