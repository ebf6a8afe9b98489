WITH past_readings AS (
    SELECT upper(mac) AS address, payload FROM stored_devices JOIN sensor_objects USING (value)
    WHERE mac SIMILAR TO '[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}' AND reading_time < TIMESTAMP '2024-02-28'
    QUALIFY row_number() OVER (PARTITION BY upper(mac), reading_time ORDER BY mbr_no, mac) = 1
), both_sides AS (
    SELECT address, generate_subscripts(payload, 1)::INTEGER - 1 AS channel, unnest(payload) AS x, true AS is_past
    FROM past_readings
    UNION ALL
    SELECT address, channel, channel_value, false FROM channel_values WHERE reading_time >= TIMESTAMP '2024-02-28'
), shares AS (
    SELECT *, count(*) FILTER (is_past) OVER up_to / count(*) FILTER (is_past) OVER whole
            - count(*) FILTER (NOT is_past) OVER up_to / count(*) FILTER (NOT is_past) OVER whole AS gap
    FROM both_sides WHERE isfinite(x)
    WINDOW whole AS (PARTITION BY address, channel), up_to AS (PARTITION BY address, channel ORDER BY x)
)
SELECT address, channel, count(*) FILTER (is_past) AS past_n, count(*) FILTER (NOT is_past) AS recent_n,
       (list(x ORDER BY x) FILTER (is_past))[(past_n + 1) // 2] AS past_median,
       (list(x ORDER BY x) FILTER (NOT is_past))[(recent_n + 1) // 2] AS recent_median,
       max(abs(gap)) AS distance
FROM shares GROUP BY address, channel HAVING past_n > 0 AND recent_n > 0
