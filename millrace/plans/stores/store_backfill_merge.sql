SELECT mbr_no AS old_mbr_no, mac, value, receivedtime FROM ble_store
UNION ALL
SELECT NULL, mac, value, receivedtime_member::VARCHAR
FROM entries e
WHERE json_type(receivedtime_member) = 'VARCHAR'
  AND NOT EXISTS (FROM stored_rows s WHERE s.mac = e.mac AND s.receive_text = e.receivedtime)
QUALIFY row_number() OVER (PARTITION BY mac, receivedtime ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
