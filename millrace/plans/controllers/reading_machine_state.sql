SELECT address, reading_time, r.site, level, state, msg_timestamp AS state_at
FROM readings r
LEFT JOIN (FROM documents WHERE state IS NOT NULL) d
       ON d.site = r.site AND msg_timestamp BETWEEN reading_time - INTERVAL 5 MINUTE AND reading_time
QUALIFY row_number() OVER (PARTITION BY address, reading_time
                           ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
