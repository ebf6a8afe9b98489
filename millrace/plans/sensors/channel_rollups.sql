SELECT grain, address, channel, date_trunc(grain, reading_time) AS period_start, count(*) AS samples,
       min(channel_value) AS min_value, max(channel_value) AS max_value, avg(channel_value) AS mean_value,
       sqrt(avg(channel_value * channel_value)) AS rms_value, arg_max(channel_value, reading_time) AS latest_value
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM channel_values)
GROUP BY ALL
