WITH known AS (
    SELECT * FROM track_pings WHERE event_time <= TIMESTAMP '2026-03-27'
), last_waits AS (
    SELECT vessel_id, min(event_time) AS wait_start, max(event_time) AS last_ping, count(*) AS pings,
           first(previous_zone_code ORDER BY event_time) AS previous_zone_code
    FROM (
        SELECT * FROM known
        QUALIFY bool_and(zone_code IS NOT DISTINCT FROM 'OPEN_SEA') OVER (PARTITION BY vessel_id ORDER BY event_time DESC)
    )
    GROUP BY vessel_id
)
SELECT vessel_id, vessel_name, wait_start, last_ping, pings,
       epoch(TIMESTAMP '2026-03-27' - wait_start) / 3600 AS wait_hours, previous_zone_code
FROM last_waits
LEFT JOIN vessels USING (vessel_id)
WHERE last_ping >= TIMESTAMP '2026-03-27' - INTERVAL 24 HOUR
