-- The terms that the jobs' statements share, for DuckDB. Each table of the data folder is a view of its name.
WITH RECURSIVE

envelope_members AS (
    SELECT line_no, m.key AS name, m.type, m.value ->> '$' AS text
    FROM envelope_lines, json_each(CASE WHEN try(json_type(envelope)) = 'OBJECT' THEN envelope END) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY line_no, m.key)
),

sound_envelopes AS (
    SELECT line_no,
           max(text) FILTER (name = 'topic' AND type = 'VARCHAR') AS topic,
           max(try_cast(text AS INTEGER)) FILTER (name = 'partition' AND type LIKE '%INT') AS msg_partition,
           max(try_cast(text AS BIGINT)) FILTER (name = 'offset' AND type LIKE '%INT') AS msg_offset,
           max(text) FILTER (name = 'value') AS message_text,
           from_base64(max(text) FILTER (
               name = 'key' AND type = 'VARCHAR'
               AND text SIMILAR TO '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')) AS msg_key,
           try_strptime(max(text) FILTER (name = 'timestamp' AND text SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
                        '%Y-%m-%d %H:%M:%S') AS msg_timestamp
    FROM envelope_members
    GROUP BY line_no
    HAVING topic IS NOT NULL AND msg_partition IS NOT NULL AND msg_offset IS NOT NULL
       AND bool_or(name = 'value' AND type IN ('VARCHAR', 'NULL'))
    QUALIFY line_no = min(line_no) OVER (PARTITION BY topic, msg_partition, msg_offset)
),

-- Bytes as UTF-8. The pattern matches a character, the beginning of one, or a stray byte.
texts AS (
    SELECT bytes, coalesce(try(decode(bytes)), array_to_string(list_transform(
        regexp_extract_all(hex(bytes),
            '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..'),
        lambda code: coalesce(try(decode(unhex(code))), chr(65533))), '')) AS text
    FROM (SELECT msg_key AS bytes FROM broker_messages
          UNION SELECT msg_value FROM broker_messages
          UNION SELECT msg_key FROM sound_envelopes)
    WHERE bytes IS NOT NULL
),

-- Each message once, from the log (no line_no) and from the spool.
all_messages AS MATERIALIZED (
    SELECT row_number() OVER () AS message_id, *, try(json_type(message_text)) AS text_type
    FROM (
        SELECT DISTINCT topic, msg_partition, msg_offset, make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp,
               msg_timestamp_type, msg_key, msg_value, k.text AS sender, v.text AS message_text
        FROM broker_messages LEFT JOIN texts k ON k.bytes = msg_key LEFT JOIN texts v ON v.bytes = msg_value
        UNION ALL BY NAME
        SELECT sound_envelopes.*, text AS sender FROM sound_envelopes LEFT JOIN texts ON bytes = msg_key
    )
),

top_members AS (
    SELECT message_id,
           arg_max(m.value, m.id) FILTER (m.key = 'data') AS data_member,
           arg_max(m.value, m.id) FILTER (m.key = 'receivedtime') AS receivedtime_member,
           arg_max(m.value, m.id) FILTER (m.key = 'tag') AS tag_member,
           arg_max(m.value, m.id) FILTER (m.key = 'body') AS body,
           arg_max(m.value, m.id) FILTER (m.key = 'status') AS status
    FROM all_messages, json_each(CASE WHEN text_type = 'OBJECT' THEN message_text END) m
    GROUP BY message_id
),

data_members AS (
    SELECT message_id, m.key AS name, arg_max(m.value, m.id) AS value
    FROM top_members, json_each(CASE WHEN json_type(data_member) = 'OBJECT' THEN data_member END) m
    GROUP BY ALL
),

heartbeats AS (
    SELECT message_id FROM data_members GROUP BY message_id
    HAVING count(*) = 1 AND max(name) = 'rssi' AND max(try_cast(value::VARCHAR AS DOUBLE)) = -64
),

all_parsed AS (
    SELECT *,
           nullif(data_member::VARCHAR, 'null') AS data,
           receivedtime_member ->> '$' AS receivedtime,
           tag_member ->> '$' AS tag,
           nullif(split_part(tag, '/', 1), '') AS site,
           message_id IN (FROM heartbeats) AS is_heartbeat,
           topic = 'ble' AND data IS NULL
               AND (coalesce(body::VARCHAR, 'null') <> 'null' OR coalesce(status::VARCHAR, 'null') <> 'null') AS is_response,
           CASE WHEN message_text IS NULL THEN 'null_value'
                WHEN text_type IS NULL THEN 'bad_json'
                WHEN data IS NULL THEN 'no_data'
                WHEN topic = 'ble' AND json_type(data) <> 'OBJECT' THEN 'not_object' END AS rejection
    FROM all_messages LEFT JOIN top_members USING (message_id)
),

messages AS (FROM all_parsed WHERE line_no IS NULL),

-- The rows that each message gives in either row shape.
shaped_rows AS (
    SELECT 'device_map' AS row_shape, all_parsed.*, name AS mac, value::VARCHAR AS value
    FROM all_parsed JOIN data_members USING (message_id) WHERE NOT is_heartbeat AND name <> 'ip'
    UNION ALL
    SELECT 'document', *, '', data FROM all_parsed WHERE data IS NOT NULL AND NOT is_heartbeat
),

standard_rows AS (
    FROM shaped_rows WHERE (topic = 'ble' AND row_shape = 'device_map') OR (topic = 'plc' AND row_shape = 'document')
),

packet_elements AS (
    SELECT messages.*, e.key::INTEGER AS packet_index, e.value -> '$.packet' AS packet
    FROM messages, json_each(CASE WHEN json_type(body, '$.packets') = 'ARRAY' THEN body -> '$.packets' END) e
    WHERE is_response
),

list_elements AS (
    SELECT record_id, topic, tag, unnest(datalist) AS element, generate_subscripts(datalist, 1)::INTEGER - 1 AS list_index
    FROM datalist_records
),

stored_texts AS (
    SELECT *, CASE WHEN try(json_type(receivedtime)) = 'VARCHAR' THEN receivedtime ->> '$' END AS receive_text
    FROM (SELECT 'ble_store' AS store_name, * FROM ble_store
          UNION ALL BY NAME SELECT 'plc_store' AS store_name, * FROM plc_store)
),

stored_devices AS (
    SELECT mbr_no, mac, value FROM ble_store WHERE mac IS NOT NULL
    UNION ALL
    SELECT mbr_no, m.key, arg_max(m.value, m.id)::VARCHAR
    FROM ble_store s, json_each(CASE WHEN try(json_type(s.value)) = 'OBJECT' THEN s.value END) m
    WHERE s.mac IS NULL AND m.key <> 'ip'
    GROUP BY mbr_no, m.key
),

sensor_texts AS (
    SELECT value, CASE WHEN try(json_type(value)) = 'OBJECT' THEN value::JSON END AS object
    FROM (SELECT value FROM standard_rows WHERE topic = 'ble'
          UNION SELECT (packet -> '$.data')::VARCHAR FROM packet_elements
          UNION SELECT value FROM stored_devices)
),

valid_times AS (
    SELECT time_text, try_cast(left(rtrim(time_text, 'Z'), 26) AS TIMESTAMP) AS valid_time
    FROM (SELECT receivedtime AS time_text FROM all_parsed
          UNION SELECT packet ->> '$."received.time"' FROM packet_elements
          UNION SELECT object ->> '$.time' FROM sensor_texts
          UNION SELECT element.time FROM list_elements
          UNION SELECT receive_text FROM stored_texts)
    WHERE time_text SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z?' AND time_text NOT LIKE '0000%'
      AND valid_time IS NOT NULL
),

-- The typed members of every sensor object, by its JSON text. A JSON string keeps its quotes and is no number.
sensor_objects AS (
    SELECT value,
           object ->> '$.mac' AS sensor_mac,
           object ->> '$.time' AS sensor_time,
           valid_time AS reading_time,
           CASE WHEN try_cast((object -> '$.msgId')::VARCHAR AS DOUBLE) % 1 = 0
                THEN try_cast(object ->> '$.msgId' AS BIGINT) END AS msgid,
           CASE WHEN try_cast((object -> '$.rssi')::VARCHAR AS DOUBLE) % 1 = 0
                THEN try_cast(object ->> '$.rssi' AS INTEGER) END AS rssi,
           CASE WHEN json_type(object, '$.payload') = 'ARRAY'
                THEN list_transform((object -> '$.payload')::JSON[], lambda x: try_cast(x::VARCHAR AS DOUBLE)) END AS payload
    FROM sensor_texts LEFT JOIN valid_times ON time_text = (object ->> '$.time')
),

entries AS (
    SELECT *,
           CASE WHEN mac SIMILAR TO '[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}' THEN upper(mac) END AS address,
           CASE WHEN isfinite(payload[2]) AND isfinite(payload[3]) AND isfinite(payload[4])
                THEN list_max(payload[2:4]) END AS level
    FROM standard_rows JOIN sensor_objects USING (value)
    WHERE topic = 'ble' AND line_no IS NULL
),

documents AS (
    SELECT *, CASE WHEN translate(data ->> '$.state', 'adefilnoprstu', 'ADEFILNOPRSTU') IN ('RUN', 'IDLE', 'STOP', 'FAULT')
                   THEN upper(data ->> '$.state') END AS state
    FROM standard_rows WHERE topic = 'plc' AND line_no IS NULL
),

packets AS (
    SELECT packet_elements.* EXCLUDE (tag), packet ->> '$.tag' AS tag, sensor_objects.*,
           CASE WHEN sensor_mac SIMILAR TO '[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}' THEN upper(sensor_mac) END AS address
    FROM packet_elements JOIN sensor_objects ON value = (packet -> '$.data')::VARCHAR
    WHERE json_type(packet, '$.data') = 'OBJECT'
),

elements AS (
    SELECT record_id, list_index, topic, tag, element.*, valid_time AS reading_time,
           CASE WHEN element.mac SIMILAR TO '[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}' THEN upper(element.mac) END AS address
    FROM list_elements LEFT JOIN valid_times ON time_text = element.time
    WHERE element IS NOT NULL
),

readings AS (
    SELECT *,
           nullif(split_part(tag, '/', 1), '') AS site,
           CASE WHEN isfinite(payload[2]) AND isfinite(payload[3]) AND isfinite(payload[4])
                THEN list_max(payload[2:4]) END AS level
    FROM elements
    WHERE address IS NOT NULL AND reading_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY address, reading_time ORDER BY record_id, list_index) = 1
),

channel_values AS (
    FROM (SELECT address, reading_time, site, generate_subscripts(payload, 1)::INTEGER - 1 AS channel,
                 unnest(payload) AS channel_value
          FROM readings)
    WHERE isfinite(channel_value)
),

stored_rows AS (
    SELECT stored_texts.*, valid_time AS received_at FROM stored_texts LEFT JOIN valid_times ON time_text = receive_text
),

saved_offsets AS (
    SELECT topic, msg_partition, last(next_offset ORDER BY committed_at, next_offset) AS saved_offset,
           max(next_offset) > saved_offset AS rewound
    FROM offset_commits GROUP BY topic, msg_partition
),

kinds(type, kind) AS (
    VALUES ('UBIGINT', 'number'), ('BIGINT', 'number'), ('DOUBLE', 'number'), ('VARCHAR', 'string'),
           ('BOOLEAN', 'boolean'), ('NULL', 'null'), ('OBJECT', 'object'), ('ARRAY', 'array')
),

-- JSON texts with every number written as a double, in the fewest digits that give it back.
stored_forms AS (
    SELECT json_text, array_to_string(list_transform(
        regexp_extract_all(json_text, '"(?:[^"\\]|\\.)*"|-?\d[-+.\deE]*|[^"\d-]+'),
        lambda token: CASE
            WHEN NOT token SIMILAR TO '-?\d.*' THEN token
            WHEN token::DOUBLE = 0 THEN '0.0'
            WHEN abs(token::DOUBLE) >= 0.001 AND abs(token::DOUBLE) < 1e7 THEN token::DOUBLE::VARCHAR
            ELSE regexp_replace(list_filter(
                list_transform(range(1, 17), lambda digits: printf('%.' || digits || 'E', token::DOUBLE)),
                lambda written: written::DOUBLE = token::DOUBLE)[1], 'E\+?(-?)0*', 'E\1')
        END), '') AS stored_text
    FROM (SELECT data_member::VARCHAR AS json_text FROM top_members
          UNION SELECT receivedtime_member::VARCHAR FROM top_members
          UNION SELECT value::VARCHAR FROM data_members)
    WHERE json_text IS NOT NULL
)
