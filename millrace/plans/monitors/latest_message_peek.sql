SELECT topic, msg_partition, msg_offset, msg_timestamp, sender, message_text
FROM messages
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY msg_timestamp DESC, msg_offset DESC, msg_partition DESC) = 1
