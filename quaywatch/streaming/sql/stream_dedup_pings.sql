SELECT vessel_id, event_time, ingest_seq, vessel_name, zone_code, lat, lon, count(*) OVER same_ping AS copies
FROM ais_pings
WHERE vessel_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND event_time IS NOT NULL
WINDOW same_ping AS (PARTITION BY vessel_id, event_time)
QUALIFY ingest_seq = max(ingest_seq) OVER same_ping
