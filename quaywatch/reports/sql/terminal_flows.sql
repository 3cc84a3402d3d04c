SELECT from_zone_code, to_zone_code,
       count(*) AS moves,
       count(DISTINCT vessel_id) AS vessel_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY from_zone_code) AS share_pct,
       avg(transit_seconds) FILTER (transit_seconds >= 0) / 3600 AS mean_transit_hours
FROM terminal_moves
GROUP BY from_zone_code, to_zone_code
