SELECT topic, msg_partition, msg_offset, mac, value, receivedtime, false AS quarantined
FROM standard_rows WHERE line_no IS NULL
UNION ALL
SELECT topic, msg_partition, msg_offset, '', message_text, NULL, true
FROM messages WHERE topic IN ('ble', 'plc') AND rejection IS NOT NULL
