WITH live AS (
    SELECT DISTINCT site, date_trunc('minute', msg_timestamp) AS live_minute
    FROM messages WHERE topic = 'ble' AND data IS NOT NULL
), silences AS (
    SELECT address, site, msg_timestamp AS silent_from,
           lead(msg_timestamp) OVER (PARTITION BY address ORDER BY msg_timestamp, msg_partition, msg_offset) AS silent_until
    FROM entries WHERE address IS NOT NULL AND level IS NOT NULL AND site IS NOT NULL
)
SELECT address, silent_from, silent_until, site, count(*) AS live_minutes
FROM silences JOIN live USING (site)
WHERE live_minute > date_trunc('minute', silent_from) AND coalesce(live_minute < date_trunc('minute', silent_until), true)
GROUP BY ALL
HAVING count(*) >= 10
