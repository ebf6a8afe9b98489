SELECT msg_partition, msg_offset, packet_index, sensor_mac AS mac, msgid, rssi, payload, reading_time, tag,
       packet ->> '$."received.time"' AS received_text, valid_time AS received_at,
       status ->> '$.code' AS status_code, status ->> '$.message' AS status_message
FROM packets LEFT JOIN valid_times ON time_text = (packet ->> '$."received.time"')
