SELECT call_id, vessel_id, vessel_name, description AS terminal, arrival, departure,
       (sign(micros) * ((abs(micros) + 18000000) // 36000000) * 0.01)::DECIMAL(12, 2) AS stay_hours,
       micros > 72 * 3600e6 AS overstay
FROM (SELECT *, epoch_us(coalesce(departure, TIMESTAMP '2026-02-01')) - epoch_us(arrival) AS micros FROM port_calls)
LEFT JOIN vessels USING (vessel_id)
LEFT JOIN terminals USING (zone_code)
