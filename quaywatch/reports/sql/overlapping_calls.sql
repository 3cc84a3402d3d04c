WITH calls AS (
    SELECT *, coalesce(departure, TIMESTAMP '2026-02-01') AS ends FROM port_calls WHERE zone_code <> 'OPEN_SEA'
)
SELECT c.call_id, c.vessel_id, c.arrival,
       b.call_id AS blocker_call_id,
       b.zone_code = c.zone_code AS same_terminal,
       greatest(epoch(least(b.ends, c.ends) - c.arrival) / 3600, 0) AS overlap_hours
FROM calls c
JOIN calls b ON b.vessel_id = c.vessel_id AND b.arrival < c.arrival AND b.ends > c.arrival
QUALIFY row_number() OVER (PARTITION BY c.call_id ORDER BY b.ends DESC, b.arrival, b.call_id) = 1
