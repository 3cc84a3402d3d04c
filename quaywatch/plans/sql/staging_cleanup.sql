SELECT ingest_seq, vessel_id, vessel_name, zone_code, lat, lon, event_time, landed_at
FROM cleaned_staging
