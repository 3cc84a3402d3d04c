WITH runs (as_of, cutoff) AS (
    VALUES (TIMESTAMP '2026-03-26 12:00:00', TIMESTAMP '2026-03-26 12:00:00'), (TIMESTAMP '2026-03-27', TIMESTAMP 'infinity')
), seen AS (
    SELECT *
    FROM ais_pings
    JOIN runs ON landed_at < cutoff
    WHERE vessel_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND event_time IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY as_of, vessel_id, event_time)
), calls AS (
    SELECT *
    FROM (
        SELECT vessel_id, zone_code, arrival, TIMESTAMP '-infinity' AS added_at FROM port_calls
        UNION ALL
        SELECT vessel_id, zone_code, event_time, as_of
        FROM seen
        QUALIFY zone_code <> 'OPEN_SEA'
            AND zone_code IS DISTINCT FROM lag(zone_code) OVER (PARTITION BY as_of, vessel_id ORDER BY event_time)
    )
    QUALIFY added_at = min(added_at) OVER (PARTITION BY vessel_id, arrival)
)
SELECT as_of, 'map' AS panel, zone_code, event_time AS shown_time, vessel_id, lat, lon, NULL::BIGINT AS arrivals
FROM seen
WHERE event_time > as_of - INTERVAL 24 HOURS AND event_time <= as_of
QUALIFY event_time = max(event_time) OVER (PARTITION BY as_of, vessel_id)
UNION ALL
SELECT as_of, 'trend', zone_code, date_trunc('hour', arrival) AS hour_start, NULL, NULL, NULL, count(*)
FROM calls
JOIN runs ON added_at <= as_of
WHERE zone_code <> 'OPEN_SEA'
GROUP BY as_of, zone_code, hour_start
