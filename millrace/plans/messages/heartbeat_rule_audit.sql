SELECT topic, msg_partition, msg_offset, stored_text,
       (SELECT count(*) FROM standard_rows r WHERE r.message_id = m.message_id) AS lost_rows
FROM messages m JOIN stored_forms ON json_text = data
WHERE topic IN ('ble', 'plc') AND NOT is_heartbeat
  AND length(regexp_replace(stored_text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) = 14
