SELECT msg_seq,
       coalesce(arg_min(g.zone_code, g.fence_id), 'OPEN_SEA') AS zone_code,
       min(g.fence_id) AS fence_id,
       count(g.fence_id)::INT AS fences_matched
FROM decoded_messages
LEFT JOIN (SELECT * FROM geofences WHERE fence_set = 'live') g
  ON lat BETWEEN lat_min::DOUBLE AND lat_max::DOUBLE AND lon BETWEEN lon_min::DOUBLE AND lon_max::DOUBLE
WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY msg_seq
