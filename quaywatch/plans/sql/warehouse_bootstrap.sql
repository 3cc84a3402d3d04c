SELECT 'staging' AS table_name, count(*) AS row_count, min(event_time) AS earliest, max(event_time) AS latest FROM ais_pings
UNION ALL
SELECT 'vessels', count(*), min(registered_at), max(registered_at) FROM vessels
UNION ALL
SELECT 'port_calls', count(*), min(arrival), max(arrival) FROM port_calls
UNION ALL
SELECT 'terminals', count(*), NULL, NULL
FROM (SELECT zone_code FROM terminals UNION SELECT zone_code FROM geofences WHERE fence_set = 'live' UNION SELECT 'OPEN_SEA')
UNION ALL
SELECT 'calendar', count(*), min(midnight), max(midnight)
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS calendar (midnight)
