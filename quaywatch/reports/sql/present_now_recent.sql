SELECT call_id, vessel_id, vessel_name, description AS terminal, arrival,
       (round(epoch(TIMESTAMP '2026-02-01' - arrival) / 36)::BIGINT * 0.01)::DECIMAL(12, 2) AS elapsed_hours
FROM port_calls
LEFT JOIN vessels USING (vessel_id)
LEFT JOIN terminals USING (zone_code)
WHERE departure IS NULL AND arrival > TIMESTAMP '2026-02-01' - INTERVAL 24 HOUR
