SELECT vessel_id, vessel_name, registered_at, false AS is_new FROM vessels
UNION ALL
SELECT vessel_id, vessel_name, TIMESTAMP '2026-03-27', true
FROM ais_pings
WHERE vessel_id IS NOT NULL AND vessel_id NOT IN (SELECT vessel_id FROM vessels)
QUALIFY row_number() OVER (PARTITION BY vessel_id ORDER BY event_time NULLS LAST, ingest_seq) = 1
