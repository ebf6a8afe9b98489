WITH reports AS (
    SELECT sender, msg_timestamp, state, row_number() OVER w AS place, lead(msg_timestamp) OVER w AS next_at
    FROM documents WHERE state IS NOT NULL AND sender IS NOT NULL
    WINDOW w AS (PARTITION BY sender ORDER BY msg_timestamp, msg_partition, msg_offset)
), faults AS (
    SELECT *, place - row_number() OVER (PARTITION BY sender ORDER BY place) AS run FROM reports WHERE state = 'FAULT'
)
SELECT sender, row_number() OVER (PARTITION BY sender ORDER BY run) AS episode_no,
       min(msg_timestamp) AS failed_at, last(next_at ORDER BY place) AS recovered_at, count(*) AS reports,
       epoch_us(recovered_at) - epoch_us(failed_at) AS downtime_us
FROM faults
GROUP BY sender, run
