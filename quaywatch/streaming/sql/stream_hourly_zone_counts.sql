SELECT zone_code, date_trunc('hour', event_time) AS hour_start, city, count(*) AS pings,
       count(*) FILTER (landed_at > event_time + INTERVAL 1 HOUR) AS late_pings, count(DISTINCT vessel_id) AS vessel_count
FROM ais_pings
LEFT JOIN terminals USING (zone_code)
WHERE event_time IS NOT NULL
GROUP BY ALL
