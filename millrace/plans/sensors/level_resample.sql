SELECT address, grid_time, arg_max(level, reading_time) AS level, max(reading_time) AS reading_time,
       max(reading_time) <= grid_time - INTERVAL 1 MINUTE AS carried
FROM (SELECT *, date_trunc('minute', reading_time) + to_minutes(unnest(range(6))) AS grid_time
      FROM readings WHERE level IS NOT NULL)
WHERE reading_time <= grid_time AND reading_time > grid_time - INTERVAL 5 MINUTE
GROUP BY address, grid_time
