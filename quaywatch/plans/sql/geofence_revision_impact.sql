WITH labelled AS (
    SELECT vessel_id, event_time, zone_code AS old_code,
           coalesce((
               SELECT arg_min(g.zone_code, fence_id) FROM geofences g
               WHERE fence_set = 'revised' AND lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
           ), 'OPEN_SEA') AS new_code
    FROM track_pings
), sides AS (
    SELECT *, true AS is_old, old_code AS zone_code FROM labelled
    UNION ALL
    SELECT *, false, new_code FROM labelled
)
SELECT zone_code,
       count(*) FILTER (is_old) AS old_pings,
       count(*) FILTER (NOT is_old) AS new_pings,
       count(*) FILTER (is_old AND old_code = new_code) AS kept_pings,
       count(*) FILTER (is_old AND entered) AS old_arrivals,
       count(*) FILTER (NOT is_old AND entered) AS new_arrivals
FROM (
    SELECT *, zone_code <> 'OPEN_SEA'
              AND zone_code IS DISTINCT FROM lag(zone_code) OVER (PARTITION BY is_old, vessel_id ORDER BY event_time) AS entered
    FROM sides
)
GROUP BY zone_code
