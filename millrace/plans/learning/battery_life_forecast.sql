WITH points AS (
    SELECT DISTINCT upper(mac) AS address, received_at, epoch_us(received_at) / 86400e6 AS day, payload[8] AS charge
    FROM stored_rows JOIN sensor_objects USING (value)
    WHERE mac SIMILAR TO '[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}' AND received_at IS NOT NULL AND isfinite(payload[8])
)
SELECT address, count(*) AS points, max(received_at) AS last_seen,
       if(abs(regr_slope(charge, day)) < 0.000001, 0, regr_slope(charge, day)) AS slope_per_day,
       avg(charge) + regr_slope(charge, day) * (max(day) - avg(day)) AS fitted_charge,
       CASE WHEN slope_per_day < 0 THEN greatest(fitted_charge / -slope_per_day, 0) END AS days_left
FROM points GROUP BY address
HAVING max(received_at) >= min(received_at) + INTERVAL 24 HOUR
