SELECT call_id, vessel_id, vessel_name, arrival AS wait_start,
       epoch(coalesce(departure, TIMESTAMP '2026-02-01') - arrival) / 3600 AS wait_hours
FROM port_calls
LEFT JOIN vessels USING (vessel_id)
WHERE zone_code = 'OPEN_SEA'
