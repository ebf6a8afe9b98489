SELECT address, msg_day, sum(heard)::BIGINT AS sightings, count(*) AS hubs,
       first(sender ORDER BY mean_rssi DESC, sender) AS best_hub, max(mean_rssi) AS best_rssi,
       max(mean_rssi) - list(mean_rssi ORDER BY mean_rssi DESC)[2] AS margin
FROM (SELECT address, msg_timestamp::DATE AS msg_day, sender, count(*) AS heard, sum(rssi) / count(*) AS mean_rssi
      FROM entries WHERE address IS NOT NULL AND rssi IS NOT NULL AND sender IS NOT NULL GROUP BY ALL)
GROUP BY ALL
