SELECT topic, time_bucket(INTERVAL 5 SECOND, msg_timestamp) + INTERVAL 5 SECOND AS flush_at,
       count(*) AS queued,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS queued_bytes,
       coalesce(sum(row_count), 0)::BIGINT AS rows_to_write,
       epoch_us(flush_at) - epoch_us(min(msg_timestamp)) AS longest_wait_us,
       first(msg_partition ORDER BY msg_timestamp, msg_partition, msg_offset) AS head_partition,
       first(msg_offset ORDER BY msg_timestamp, msg_partition, msg_offset) AS head_offset
FROM messages LEFT JOIN (SELECT message_id, count(*) AS row_count FROM standard_rows GROUP BY ALL) USING (message_id)
WHERE topic IN ('ble', 'plc')
GROUP BY topic, flush_at
