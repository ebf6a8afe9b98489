WITH repairs AS (
    SELECT msg_partition, msg_offset,
           CASE WHEN rejection = 'bad_json' THEN 'prefix' WHEN text_type = 'VARCHAR' THEN 'wrapped'
                WHEN json_type(data) = 'VARCHAR' THEN 'data_wrapped' END AS repair,
           try(CASE repair WHEN 'prefix' THEN regexp_extract(message_text, '(?s)\{.*')
                           WHEN 'wrapped' THEN message_text ->> '$' ELSE message_text END::JSON) AS repaired,
           CASE WHEN repair = 'data_wrapped' THEN try((data ->> '$')::JSON) ELSE repaired -> '$.data' END AS new_data
    FROM messages WHERE topic = 'ble' AND repair IS NOT NULL
), recovered AS (
    SELECT msg_partition, msg_offset, m.key AS mac, arg_max(m.value, m.id)::VARCHAR AS value,
           repaired ->> '$.receivedtime' AS receivedtime, repair
    FROM repairs, json_each(CASE WHEN json_type(new_data) = 'OBJECT' THEN new_data END) m
    GROUP BY ALL
)
FROM recovered
QUALIFY mac <> 'ip' AND NOT (count(*) OVER (PARTITION BY msg_partition, msg_offset) = 1 AND mac = 'rssi'
                             AND try_cast(value AS DOUBLE) IS NOT DISTINCT FROM -64)
