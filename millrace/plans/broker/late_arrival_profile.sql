SELECT topic, date_trunc('hour', msg_timestamp) AS hour_start, count(*) AS messages,
       count(*) FILTER (lateness > 0) AS late,
       count(*) FILTER (lateness > 5e6) AS over_5s,
       count(*) FILTER (lateness > 60e6) AS over_1m,
       count(*) FILTER (lateness > 3600e6) AS over_1h,
       max(lateness) AS max_lateness_us
FROM (SELECT *, epoch_us(max(msg_timestamp) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset))
                - epoch_us(msg_timestamp) AS lateness
      FROM messages)
GROUP BY ALL
