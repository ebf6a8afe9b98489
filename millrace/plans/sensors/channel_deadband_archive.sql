WITH RECURSIVE series AS MATERIALIZED (
    SELECT *, reading_time::DATE AS day,
           row_number() OVER (PARTITION BY address, channel, reading_time::DATE ORDER BY reading_time) AS place
    FROM channel_values
), walk AS (
    SELECT address, channel, day, place, reading_time, reading_time AS kept_at, channel_value AS kept
    FROM series WHERE place = 1
    UNION ALL
    SELECT address, channel, day, place, reading_time, if(moved, reading_time, kept_at), if(moved, channel_value, kept)
    FROM (
        SELECT s.*, kept_at, kept,
               abs(channel_value - kept) > if(s.channel BETWEEN 1 AND 6, 0.05, 2)::DOUBLE + 0.000001::DOUBLE AS moved
        FROM walk w JOIN series s
          ON s.address = w.address AND s.channel = w.channel AND s.day = w.day AND s.place = w.place + 1
    )
)
SELECT address, channel, kept_at AS reading_time, kept AS channel_value, count(*) AS samples,
       max(walk.reading_time) AS held_until
FROM walk GROUP BY address, channel, kept_at, kept
