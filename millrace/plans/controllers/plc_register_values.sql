WITH RECURSIVE walk(msg_partition, msg_offset, pointer, node) AS (
    SELECT msg_partition, msg_offset, '', data::JSON FROM documents
    UNION ALL
    SELECT msg_partition, msg_offset, pointer || '/' || replace(replace(c.key, '~', '~0'), '/', '~1'), c.value
    FROM walk, json_each(CASE WHEN json_type(node) IN ('OBJECT', 'ARRAY') THEN node END) c
)
SELECT msg_partition, msg_offset, pointer AS path, kind,
       CASE WHEN kind = 'number' THEN node::DOUBLE END AS number_value,
       CASE WHEN kind IN ('string', 'boolean') THEN node ->> '$' END AS text_value
FROM walk JOIN kinds ON type = json_type(node)
WHERE kind NOT IN ('object', 'array') OR node::VARCHAR IN ('{}', '[]')
