WITH signs AS (
    SELECT *, msg_timestamp > lag(msg_timestamp) OVER (PARTITION BY topic, sender ORDER BY msg_timestamp)
                              + INTERVAL 10 MINUTE AS is_start
    FROM messages WHERE topic IN ('ble', 'plc') AND sender IS NOT NULL
)
SELECT topic, sender, min(msg_timestamp) AS started_at, max(msg_timestamp) AS ended_at, count(*) AS messages,
       count(*) FILTER (is_heartbeat) AS heartbeats, bool_and(is_heartbeat) AS only_heartbeats
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY topic, sender ORDER BY msg_timestamp) AS session_no FROM signs)
GROUP BY topic, sender, session_no
