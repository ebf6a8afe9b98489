SELECT mbr_no, value, receivedtime, NULL::INTEGER AS msg_partition, NULL::BIGINT AS msg_offset FROM plc_store
UNION ALL
SELECT (SELECT coalesce(max(mbr_no), 0) FROM plc_store)
           + row_number() OVER (ORDER BY msg_timestamp, msg_partition, msg_offset),
       value, receivedtime, msg_partition, msg_offset
FROM documents LEFT JOIN saved_offsets USING (topic, msg_partition)
WHERE coalesce(msg_offset >= saved_offset, true)
