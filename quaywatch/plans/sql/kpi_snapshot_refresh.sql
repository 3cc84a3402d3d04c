SELECT call_id, vessel_id, vessel_name, description AS terminal, arrival, departure,
       epoch(coalesce(departure, TIMESTAMP '2026-02-01') - arrival) / 3600 AS stay_hours,
       stay_hours > 48 AS overstay,
       if(departure IS NULL, 'IN PORTO', 'PARTITA') AS status
FROM port_calls
LEFT JOIN vessels USING (vessel_id)
LEFT JOIN terminals USING (zone_code)
WHERE zone_code <> 'OPEN_SEA'
