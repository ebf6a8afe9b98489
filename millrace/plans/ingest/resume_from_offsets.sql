SELECT topic, msg_partition, msg_offset, mac, value, receivedtime
FROM standard_rows LEFT JOIN saved_offsets USING (topic, msg_partition)
WHERE line_no IS NULL AND coalesce(msg_offset >= saved_offset, true)
