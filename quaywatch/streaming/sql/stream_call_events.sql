SELECT vessel_id, arrival AS event_time, 'ARRIVED' AS event_kind, zone_code, NULL::DOUBLE AS stay_hours
FROM terminal_visits
UNION ALL
SELECT vessel_id, departure, 'DEPARTED', zone_code, epoch(departure - arrival) / 3600
FROM terminal_visits
WHERE departure IS NOT NULL
