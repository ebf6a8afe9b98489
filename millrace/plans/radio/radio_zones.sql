WITH RECURSIVE heard AS (
    SELECT DISTINCT sender, address FROM entries WHERE address IS NOT NULL AND sender IS NOT NULL
), links AS (
    SELECT DISTINCT a.sender AS one, b.sender AS other FROM heard a JOIN heard b USING (address)
), reached(sender, hub) AS (
    SELECT one, other FROM links
    UNION
    SELECT sender, other FROM reached JOIN links ON one = hub
), zones AS (SELECT sender, min(hub) AS zone_id, count(*) AS zone_hubs FROM reached GROUP BY sender)
SELECT sender, zone_id, zone_hubs, zone_devices
FROM zones
JOIN (SELECT zone_id, count(DISTINCT address) AS zone_devices FROM zones JOIN heard USING (sender) GROUP BY ALL) USING (zone_id)
