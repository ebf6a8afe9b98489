SELECT *, status_code IS DISTINCT FROM '0000' AS bad_status, declared IS DISTINCT FROM listed AS bad_count,
       usable < listed AS bad_packets
FROM (SELECT msg_partition, msg_offset, status ->> '$.code' AS status_code,
             CASE WHEN try_cast((body -> '$.counts')::VARCHAR AS DOUBLE) % 1 = 0
                  THEN try_cast(body ->> '$.counts' AS BIGINT) END AS declared,
             (SELECT count(*) FROM packet_elements p WHERE p.message_id = m.message_id)::INTEGER AS listed,
             (SELECT count(*) FROM packets p
              WHERE p.message_id = m.message_id AND address IS NOT NULL AND reading_time IS NOT NULL)::INTEGER AS usable
      FROM messages m WHERE is_response)
WHERE bad_status OR bad_count OR bad_packets
