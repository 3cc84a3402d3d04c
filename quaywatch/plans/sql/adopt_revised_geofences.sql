WITH relabelled AS (
    SELECT vessel_id, event_time,
           coalesce((
               SELECT arg_min(g.zone_code, fence_id) FROM geofences g
               WHERE fence_set = 'revised' AND lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
           ), 'OPEN_SEA') AS zone_code
    FROM track_pings
), linked AS (
    SELECT *, zone_code IS DISTINCT FROM lag(zone_code) OVER (PARTITION BY vessel_id ORDER BY event_time) AS entered,
           min(event_time) FILTER (zone_code = 'OPEN_SEA') OVER (PARTITION BY vessel_id ORDER BY event_time DESC) AS next_at_sea
    FROM relabelled
), restated AS (
    SELECT vessel_id, event_time AS arrival, zone_code,
           nullif(max(event_time) FILTER (next_at_sea IS NOT NULL) OVER (PARTITION BY vessel_id, zone_code, next_at_sea),
                  event_time) AS departure
    FROM linked
    QUALIFY entered AND zone_code <> 'OPEN_SEA' AND event_time >= TIMESTAMP '2026-01-26'
    UNION ALL
    SELECT vessel_id, arrival, zone_code, departure
    FROM port_calls
    WHERE arrival < TIMESTAMP '2026-01-26' OR NOT EXISTS (SELECT 1 FROM geofences WHERE fence_set = 'revised')
)
SELECT vessel_id, arrival, coalesce(n.zone_code, o.zone_code) AS zone_code,
       if(n.zone_code IS NULL, o.departure, n.departure) AS departure,
       CASE WHEN o.zone_code IS NULL THEN 'added'
            WHEN n.zone_code IS NULL THEN 'removed'
            WHEN o.zone_code = n.zone_code AND o.departure IS NOT DISTINCT FROM n.departure THEN 'kept'
            ELSE 'changed' END AS outcome
FROM port_calls o
FULL JOIN restated n USING (vessel_id, arrival)
