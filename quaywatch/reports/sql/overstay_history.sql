SELECT *, rank() OVER (ORDER BY stay_hours DESC) AS stay_rank
FROM (
    SELECT call_id, vessel_name, description AS terminal, arrival, departure,
           (round(seconds / 36)::BIGINT * 0.01)::DECIMAL(12, 2) AS stay_hours
    FROM (SELECT *, epoch(coalesce(departure, TIMESTAMP '2026-02-01') - arrival) AS seconds FROM port_calls)
    LEFT JOIN vessels USING (vessel_id)
    LEFT JOIN terminals USING (zone_code)
    WHERE seconds > 72 * 3600
)
