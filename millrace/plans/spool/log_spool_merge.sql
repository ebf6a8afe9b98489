SELECT topic, msg_partition, msg_offset,
       CASE WHEN count(*) OVER same = 2 THEN 'both' WHEN line_no IS NULL THEN 'log' ELSE 'spool' END AS origin,
       msg_timestamp, sender, message_text
FROM all_messages
WINDOW same AS (PARTITION BY topic, msg_partition, msg_offset)
QUALIFY line_no IS NULL OR count(*) OVER same = 1
