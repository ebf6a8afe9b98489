SELECT record_id, list_index, topic, tag, mac, msgid, rssi, payload, time AS time_text, reading_time,
       CASE WHEN address IS NULL THEN 'bad_mac' WHEN reading_time IS NULL THEN 'bad_time'
            WHEN row_number() OVER (PARTITION BY address, reading_time ORDER BY record_id, list_index) > 1 THEN 'copy'
            ELSE 'ok' END AS verdict
FROM elements
