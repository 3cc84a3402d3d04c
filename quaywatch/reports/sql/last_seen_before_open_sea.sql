SELECT vessel_id, zone_code, last_seen, confirmed_pings
FROM confirmed_exits
