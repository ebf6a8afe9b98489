SELECT topic, msg_partition, msg_offset, message_text AS value, rejection AS reason
FROM messages WHERE topic IN ('ble', 'plc') AND rejection IS NOT NULL
