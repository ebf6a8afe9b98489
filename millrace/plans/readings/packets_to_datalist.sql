SELECT msg_partition, msg_offset, topic, coalesce(tag, '') AS tag,
       list({msgid: msgid, time: sensor_time, mac: sensor_mac, payload: payload, rssi: rssi} ORDER BY packet_index) AS datalist
FROM packets GROUP BY ALL
