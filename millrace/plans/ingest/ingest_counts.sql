SELECT topic,
       (SELECT count(*) FROM broker_messages b WHERE b.topic = m.topic) AS delivered_rows,
       count(*) AS messages,
       count(*) FILTER (rejection = 'null_value') AS null_value,
       count(*) FILTER (rejection = 'bad_json') AS bad_json,
       count(*) FILTER (rejection = 'no_data') AS no_data,
       count(*) FILTER (rejection = 'not_object') AS not_object,
       count(*) FILTER (is_heartbeat) AS heartbeats,
       count(*) FILTER (rejection IS NULL AND NOT is_heartbeat) AS accepted,
       (SELECT count(*) FROM standard_rows r WHERE r.topic = m.topic AND r.line_no IS NULL) AS output_rows
FROM messages m WHERE topic IN ('ble', 'plc') GROUP BY topic
