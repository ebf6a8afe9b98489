SELECT topic, msg_partition, msg_offset,
       json_object('key', to_base64(msg_key), 'value', message_text, 'topic', topic, 'partition', msg_partition,
                   'offset', msg_offset, 'timestamp', strftime(msg_timestamp, '%Y-%m-%d %H:%M:%S'),
                   'timestampType', msg_timestamp_type)::VARCHAR AS envelope
FROM messages
