SELECT vessel_id, zone_code, max(event_time) AS last_seen, count(*) AS confirmed_pings
FROM track_pings p
WHERE zone_code <> 'OPEN_SEA'
  AND event_time < (SELECT max(s.event_time) FROM track_pings s WHERE s.vessel_id = p.vessel_id AND s.zone_code = 'OPEN_SEA')
GROUP BY vessel_id, zone_code
