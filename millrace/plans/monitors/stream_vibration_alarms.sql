WITH samples AS (
    SELECT address, msg_timestamp, level, row_number() OVER w AS place,
           coalesce(last_value(CASE WHEN level >= 1 THEN true WHEN level < 0.5 THEN false END IGNORE NULLS) OVER w, false) AS is_on
    FROM entries WHERE address IS NOT NULL AND level IS NOT NULL
    WINDOW w AS (PARTITION BY address ORDER BY msg_timestamp, msg_partition, msg_offset, mac)
), changes AS (
    SELECT *, lag(is_on, 1, false) OVER (PARTITION BY address ORDER BY place) AS was_on FROM samples
)
SELECT address, alarm_no, min(msg_timestamp) AS opened_at, max(msg_timestamp) FILTER (NOT is_on) AS closed_at,
       count(*) FILTER (is_on) AS samples, max(level) AS peak_level
FROM (SELECT *, count(*) FILTER (is_on AND NOT was_on) OVER (PARTITION BY address ORDER BY place) AS alarm_no FROM changes)
WHERE is_on OR was_on
GROUP BY ALL
