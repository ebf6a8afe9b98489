SELECT topic, sender, msg_timestamp::DATE AS msg_day,
       count(*) AS messages,
       count(*) FILTER (rejection = 'null_value') AS null_value,
       count(*) FILTER (rejection = 'bad_json') AS bad_json,
       count(*) FILTER (rejection = 'no_data') AS no_data,
       count(*) FILTER (rejection = 'not_object') AS not_object,
       count(*) FILTER (is_heartbeat) AS heartbeats,
       count(*) FILTER (rejection IS NULL AND NOT is_heartbeat) AS accepted,
       count(rejection) / count(*) AS rejected_share
FROM messages
WHERE topic IN ('ble', 'plc')
GROUP BY ALL
