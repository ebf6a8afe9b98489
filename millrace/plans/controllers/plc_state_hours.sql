WITH spans AS (
    SELECT sender, state, msg_timestamp AS since,
           least(lead(msg_timestamp) OVER (PARTITION BY sender ORDER BY msg_timestamp, msg_partition, msg_offset),
                 msg_timestamp + INTERVAL 5 MINUTE) AS until
    FROM documents WHERE state IS NOT NULL AND sender IS NOT NULL
), parts AS (
    SELECT *, epoch_us(least(until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(since, hour_start)) AS held
    FROM (SELECT *, date_trunc('hour', since) + to_hours(unnest([0, 1])) AS hour_start FROM spans)
)
SELECT sender, hour_start, state, sum(held)::BIGINT AS duration_us, sum(held) / 3600e6 AS hour_share
FROM parts WHERE held > 0 GROUP BY ALL
