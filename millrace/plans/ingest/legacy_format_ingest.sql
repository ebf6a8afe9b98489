WITH kept AS (
    SELECT message_id, topic, msg_partition, msg_offset,
           coalesce(d.stored_text, '') AS stored_data, coalesce(r.stored_text, '') AS receivedtime
    FROM messages
    LEFT JOIN stored_forms d ON d.json_text = data_member::VARCHAR
    LEFT JOIN stored_forms r ON r.json_text = receivedtime_member::VARCHAR
    WHERE text_type = 'OBJECT' AND length(regexp_replace(stored_data, '[\x{10000}-\x{10FFFF}]', '..', 'g')) <> 14
)
SELECT topic, msg_partition, msg_offset, '' AS mac, stored_data AS value, receivedtime FROM kept WHERE topic = 'plc'
UNION ALL
SELECT topic, msg_partition, msg_offset, name, stored_text, receivedtime
FROM kept JOIN data_members USING (message_id) JOIN stored_forms ON json_text = value::VARCHAR
WHERE topic = 'ble' AND name <> 'ip'
