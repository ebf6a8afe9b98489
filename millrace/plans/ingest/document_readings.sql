SELECT msg_partition, msg_offset, value, receivedtime FROM documents
