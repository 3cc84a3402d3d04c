SELECT call_id, c.vessel_id, c.zone_code, arrival,
       p.event_time AS last_ping,
       p.zone_code AS last_zone_code,
       coalesce(p.zone_code = c.zone_code, false) AS still_there
FROM port_calls c
JOIN track_pings p ON p.vessel_id = c.vessel_id
WHERE departure IS NULL AND c.zone_code <> 'OPEN_SEA'
  AND p.event_time BETWEEN TIMESTAMP '2026-02-01' - INTERVAL 24 HOUR AND TIMESTAMP '2026-02-01'
  AND (p.next_time IS NULL OR p.next_time > TIMESTAMP '2026-02-01')
