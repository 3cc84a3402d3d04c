SELECT vessel_id, vessel_name, zone_code, description AS terminal, lat, lon,
       min(event_time) OVER vessel AS first_seen, event_time AS last_seen, count(*) OVER vessel AS pings
FROM ais_pings
LEFT JOIN terminals USING (zone_code)
WHERE vessel_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND event_time <= landed_at + INTERVAL 1 HOUR
WINDOW vessel AS (PARTITION BY vessel_id)
QUALIFY row_number() OVER (PARTITION BY vessel_id ORDER BY event_time DESC, ingest_seq DESC) = 1
