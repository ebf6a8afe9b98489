SELECT site, window_start, count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (is_heartbeat) AS heartbeats,
       count(address) AS entries, avg(rssi) AS mean_rssi, max(level) AS max_level
FROM (SELECT message_id, site, is_heartbeat,
             time_bucket(INTERVAL 5 MINUTE, msg_timestamp) - to_minutes(unnest([0, 5])) AS window_start
      FROM messages WHERE topic = 'ble' AND data IS NOT NULL AND site IS NOT NULL)
LEFT JOIN (SELECT message_id, address, rssi, level FROM entries WHERE address IS NOT NULL) USING (message_id)
GROUP BY ALL
