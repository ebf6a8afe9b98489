SELECT msg_partition, msg_offset, mac, value, receivedtime FROM standard_rows WHERE topic = 'ble' AND line_no IS NULL
