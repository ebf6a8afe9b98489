SELECT msg_partition, msg_offset, name AS register, sender, msg_timestamp AS changed_at,
       lag(m.value::VARCHAR) OVER (PARTITION BY sender, name ORDER BY msg_timestamp, msg_partition, msg_offset) AS old_value,
       m.value::VARCHAR AS new_value
FROM documents JOIN data_members m USING (message_id)
WHERE sender IS NOT NULL
QUALIFY old_value IS DISTINCT FROM new_value
