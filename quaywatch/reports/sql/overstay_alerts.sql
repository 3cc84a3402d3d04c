SELECT call_id, vessel_id, vessel_name, description AS terminal, arrival,
       epoch(TIMESTAMP '2026-02-01' - arrival) / 3600 AS stay_hours
FROM port_calls
LEFT JOIN vessels USING (vessel_id)
LEFT JOIN terminals USING (zone_code)
WHERE departure IS NULL AND zone_code <> 'OPEN_SEA' AND arrival < TIMESTAMP '2026-02-01' - INTERVAL 48 HOUR
