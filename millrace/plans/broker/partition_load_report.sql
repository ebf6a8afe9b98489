WITH top_senders AS (
    SELECT topic, msg_partition, sender AS top_sender, count(*) AS sent
    FROM messages WHERE sender IS NOT NULL GROUP BY topic, msg_partition, sender
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition ORDER BY sent DESC, sender) = 1
), deliveries AS (SELECT topic, msg_partition, count(*) AS delivered FROM broker_messages GROUP BY ALL)
SELECT topic, msg_partition, count(*) AS messages, delivered - count(*) AS redelivered,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       coalesce(max(octet_length(msg_value)), 0) AS largest_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
       top_sender, coalesce(sent, 0) AS top_sender_messages
FROM messages JOIN deliveries USING (topic, msg_partition) LEFT JOIN top_senders USING (topic, msg_partition)
GROUP BY topic, msg_partition, delivered, top_sender, sent
