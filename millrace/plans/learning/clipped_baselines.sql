WITH RECURSIVE clipping(address, samples, rounds, levels) AS (
    SELECT address, count(*), 0, list(level) FROM readings WHERE level IS NOT NULL GROUP BY address
    UNION ALL
    SELECT address, samples, rounds + 1, list_filter(levels, lambda x: abs(x - mean) <= 3 * deviation + 0.000001) AS inside
    FROM (SELECT *, list_avg(levels) AS mean, list_stddev_pop(levels) AS deviation FROM clipping)
    WHERE rounds < 10 AND len(inside) < len(levels)
)
SELECT address, samples, len(levels) AS kept, rounds, list_avg(levels) AS baseline,
       list_avg(levels) + 3 * list_stddev_pop(levels) AS upper_limit
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY address)
