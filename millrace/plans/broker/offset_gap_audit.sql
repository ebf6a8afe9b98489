SELECT topic, msg_partition, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS missing, lag(msg_timestamp) OVER w AS before_at, msg_timestamp AS after_at
FROM messages
WINDOW w AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
