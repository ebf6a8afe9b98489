SELECT address, reading_time, level, count(*) OVER w AS baseline_n, avg(level) OVER w AS baseline_mean,
       baseline_mean + 4 * stddev_pop(level) OVER w AS upper_limit
FROM readings WHERE level IS NOT NULL
WINDOW w AS (PARTITION BY address ORDER BY epoch_us(reading_time) RANGE BETWEEN 1800000000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_n >= 10 AND level - upper_limit > 0.000001
