SELECT target_table, topic, msg_partition, msg_offset, mac, value, receivedtime
FROM shaped_rows JOIN topic_routes USING (topic, row_shape)
WHERE line_no IS NULL
