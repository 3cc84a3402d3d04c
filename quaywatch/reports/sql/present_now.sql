SELECT call_id, vessel_id, vessel_name, description AS terminal, arrival,
       epoch(TIMESTAMP '2026-02-01' - arrival) / 3600 AS elapsed_hours
FROM port_calls
JOIN vessels USING (vessel_id)
JOIN terminals USING (zone_code)
WHERE departure IS NULL AND zone_code <> 'OPEN_SEA'
