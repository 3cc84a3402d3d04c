SELECT vessel_id, event_time AS last_ping, zone_code, event_time + INTERVAL 24 HOUR AS lost_at,
       CASE WHEN next_time <= TIMESTAMP '2026-03-27' THEN next_time END AS recovered_at,
       coalesce(zone_code <> 'OPEN_SEA', false) AS in_port
FROM track_pings
WHERE least(next_time, TIMESTAMP '2026-03-27') > event_time + INTERVAL 24 HOUR
