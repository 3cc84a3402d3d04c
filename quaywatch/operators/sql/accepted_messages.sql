SELECT *,
       coalesce((
           SELECT arg_min(g.zone_code, g.fence_id) FROM geofences g
           WHERE g.fence_set = 'live'
             AND m.lat BETWEEN g.lat_min::DOUBLE AND g.lat_max::DOUBLE
             AND m.lon BETWEEN g.lon_min::DOUBLE AND g.lon_max::DOUBLE
       ), 'OPEN_SEA') AS zone_code
FROM screened_messages m
WHERE reason IS NULL
