SELECT topic, msg_partition, saved_offset, coalesce(rewound, false) AS rewound, max(msg_offset) AS last_offset,
       count(msg_offset) FILTER (is_pending) AS pending_messages,
       coalesce(sum(octet_length(msg_value)) FILTER (is_pending), 0)::BIGINT AS pending_bytes,
       min(msg_timestamp) FILTER (is_pending) AS oldest_pending_at
FROM (SELECT *, coalesce(msg_offset >= saved_offset, true) AS is_pending
      FROM messages FULL JOIN saved_offsets USING (topic, msg_partition))
GROUP BY ALL
