SELECT sender, name AS register, kind, count(*) AS documents, count(*) / all_documents AS presence,
       min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen,
       count(nullif(kind, 'null')) OVER (PARTITION BY sender, name) > 1 AS type_conflict
FROM (SELECT message_id, sender, msg_timestamp, count(*) OVER (PARTITION BY sender) AS all_documents
      FROM documents WHERE sender IS NOT NULL AND json_type(data) = 'OBJECT')
JOIN data_members USING (message_id) JOIN kinds ON type = json_type(value)
GROUP BY sender, name, kind, all_documents
