SELECT address, reading_time, source, msgid, rssi, payload, count(*) OVER (PARTITION BY address, reading_time) AS copies
FROM (SELECT 1 AS preference, 'datalist' AS source, address, reading_time, msgid, rssi, payload,
             row_number() OVER (ORDER BY record_id, list_index) AS place
      FROM elements
      UNION ALL
      SELECT 2, 'packet', address, reading_time, msgid, rssi, payload,
             row_number() OVER (ORDER BY msg_timestamp, msg_partition, msg_offset, packet_index)
      FROM packets
      UNION ALL
      SELECT 3, 'device_map', address, reading_time, msgid, rssi, payload,
             row_number() OVER (ORDER BY msg_timestamp, msg_partition, msg_offset, mac)
      FROM entries)
WHERE address IS NOT NULL AND reading_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY address, reading_time ORDER BY preference, place) = 1
