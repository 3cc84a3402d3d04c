SELECT vessel_id, zone_code, first_time AS arrival, last_time AS last_seen, pings,
       CASE WHEN next_time IS NOT NULL THEN last_time END AS departure
FROM zone_runs
WHERE zone_code <> 'OPEN_SEA'
