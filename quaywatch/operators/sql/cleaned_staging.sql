SELECT * FROM ais_pings
WHERE vessel_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
QUALIFY event_time IS NULL OR ingest_seq = max(ingest_seq) OVER (PARTITION BY vessel_id, event_time)
