-- The calls after one refresh. Ids of new calls are free, so they are left null here.
WITH calls AS (
    SELECT *, false AS is_new FROM port_calls
    UNION ALL
    SELECT NULL, vessel_id, zone_code, arrival, NULL, true FROM terminal_visits ANTI JOIN port_calls USING (vessel_id, arrival)
)
SELECT call_id, vessel_id, zone_code, arrival,
       coalesce(departure, CASE WHEN last_seen > arrival THEN last_seen END) AS departure, is_new
FROM calls
LEFT JOIN confirmed_exits USING (vessel_id, zone_code)
