SELECT topic, msg_partition, msg_offset, sender, msg_timestamp::DATE AS msg_day,
       CASE WHEN rejection IN ('null_value', 'bad_json') THEN rejection WHEN is_heartbeat THEN 'heartbeat'
            WHEN data IS NOT NULL THEN 'data' WHEN is_response THEN 'response' ELSE 'other' END AS layout,
       data AS data_json, receivedtime, valid_time AS received_at, tag
FROM messages LEFT JOIN valid_times ON time_text = receivedtime
