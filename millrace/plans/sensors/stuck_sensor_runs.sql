WITH comparable AS (
    SELECT address, reading_time, list_transform(payload, lambda x: if(isfinite(x), x, NULL)) AS payload
    FROM readings WHERE len(payload) > 0
), numbered AS (
    SELECT *, max(reading_time) OVER (PARTITION BY address) AS last_time,
           row_number() OVER (PARTITION BY address ORDER BY reading_time)
               - row_number() OVER (PARTITION BY address, payload ORDER BY reading_time) AS run
    FROM comparable
)
SELECT address, min(reading_time) AS started_at, max(reading_time) AS ended_at, count(*) AS readings,
       max(reading_time) = max(last_time) AS ongoing
FROM numbered GROUP BY address, payload, run HAVING count(*) >= 5
