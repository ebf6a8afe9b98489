WITH reports AS (
    SELECT sender, msg_timestamp, value ->> '$' AS ip,
           row_number() OVER (PARTITION BY sender ORDER BY msg_timestamp, msg_partition, msg_offset) AS place
    FROM messages JOIN data_members USING (message_id)
    WHERE topic = 'ble' AND sender IS NOT NULL AND name = 'ip' AND json_type(value) = 'VARCHAR'
)
SELECT sender, row_number() OVER w AS version_no, ip, min(msg_timestamp) AS valid_from,
       lead(min(msg_timestamp)) OVER w AS valid_to, count(*) AS messages
FROM (SELECT *, place - row_number() OVER (PARTITION BY sender, ip ORDER BY place) AS run FROM reports)
GROUP BY sender, ip, run
WINDOW w AS (PARTITION BY sender ORDER BY min(place))
