SELECT call_id, vessel_id, zone_code, arrival, CASE WHEN last_seen > arrival THEN last_seen END AS departure
FROM port_calls c
LEFT JOIN confirmed_exits USING (vessel_id, zone_code)
WHERE c.departure IS NULL
