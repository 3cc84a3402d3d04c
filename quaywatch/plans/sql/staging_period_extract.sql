SELECT ingest_seq, vessel_id, vessel_name, zone_code, lat, lon, event_time, strftime(event_time, '%Y-%m') AS event_month
FROM ais_pings
WHERE event_time >= TIMESTAMP '2026-02-25 12:00:00' AND event_time < TIMESTAMP '2026-03-04 12:00:00'
