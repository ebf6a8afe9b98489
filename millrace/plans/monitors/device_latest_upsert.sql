SELECT address, value, sender, tag, msg_partition, msg_offset,
       min(msg_timestamp) OVER (PARTITION BY address) AS first_seen, msg_timestamp AS last_seen
FROM entries WHERE address IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY address
                           ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC, mac DESC) = 1
