SELECT *, floor(median_us / 3600e6 + 0.5)::BIGINT AS zone_hours, median_us - zone_hours * 3600000000 AS drift_us
FROM (SELECT sender, msg_timestamp::DATE AS msg_day, count(*) AS messages,
             list_sort(list(epoch_us(valid_time) - epoch_us(msg_timestamp)))[(count(*) + 1) // 2] AS median_us
      FROM messages JOIN valid_times ON time_text = receivedtime
      WHERE sender IS NOT NULL AND data IS NOT NULL
      GROUP BY ALL)
