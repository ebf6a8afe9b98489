SELECT address, reading_time::DATE AS reading_day, count(*) AS readings,
       coalesce(sum(step - 1) FILTER (step BETWEEN 1 AND 32767), 0)::BIGINT AS missed,
       count(*) FILTER (step NOT BETWEEN 1 AND 32767) AS restarts,
       missed / (missed + count(*)) AS loss_rate
FROM (SELECT *, CASE WHEN lag(reading_time) OVER w >= reading_time - INTERVAL 10 MINUTE
                     THEN (msgid - lag(msgid) OVER w + 65536) % 65536 END AS step
      FROM readings WHERE msgid BETWEEN 0 AND 65535
      WINDOW w AS (PARTITION BY address ORDER BY reading_time))
GROUP BY address, reading_day
