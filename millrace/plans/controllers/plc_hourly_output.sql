WITH counters AS (
    SELECT *, try_cast(m.value::VARCHAR AS DOUBLE) AS counter,
           row_number() OVER (ORDER BY valid_time, msg_timestamp, msg_partition, msg_offset) AS place
    FROM documents JOIN data_members m USING (message_id) JOIN valid_times ON time_text = receivedtime
    WHERE sender IS NOT NULL AND name = 'count' AND counter % 1 = 0 AND counter BETWEEN 0 AND 4294967295
)
SELECT sender, date_trunc('hour', msg_timestamp) AS hour_start, count(*) AS documents,
       sum(CASE WHEN gain < 0 THEN counter ELSE coalesce(gain, 0) END)::BIGINT AS pieces,
       count(*) FILTER (gain < 0) AS resets, arg_max(counter, place)::BIGINT AS closing_count
FROM (SELECT *, counter - lag(counter) OVER (PARTITION BY sender ORDER BY place) AS gain FROM counters)
GROUP BY ALL
