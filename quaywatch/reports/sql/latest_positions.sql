SELECT vessel_id, vessel_name, zone_code, description AS terminal, lat, lon, event_time
FROM track_pings
LEFT JOIN terminals USING (zone_code)
WHERE event_time > TIMESTAMP '2026-03-27' - INTERVAL 24 HOUR AND event_time <= TIMESTAMP '2026-03-27'
QUALIFY event_time = max(event_time) OVER (PARTITION BY vessel_id)
