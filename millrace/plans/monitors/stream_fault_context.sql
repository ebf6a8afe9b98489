WITH faults AS (
    SELECT msg_partition, msg_offset, site, msg_timestamp AS fault_at
    FROM documents WHERE state = 'FAULT' AND site IS NOT NULL
), contexts AS (
    SELECT f.site, fault_at, count(level) AS samples, count(DISTINCT address) AS devices, max(level) AS peak_level
    FROM (SELECT DISTINCT site, fault_at FROM faults) f
    LEFT JOIN (FROM entries WHERE address IS NOT NULL AND level IS NOT NULL) e
           ON e.site = f.site AND e.msg_timestamp BETWEEN fault_at - INTERVAL 5 MINUTE AND fault_at
    GROUP BY ALL
)
FROM faults JOIN contexts USING (site, fault_at)
