SELECT vessel_id, event_time AS arrival, zone_code, previous_zone_code, previous_time
FROM track_pings
WHERE zone_code <> 'OPEN_SEA' AND zone_code IS DISTINCT FROM previous_zone_code
