WITH spells AS (
    SELECT vessel_id, event_time,
           max(CASE WHEN previous_time IS NULL OR event_time > previous_time + INTERVAL 24 HOUR THEN event_time END)
               OVER (PARTITION BY vessel_id ORDER BY event_time) AS heard_since
    FROM track_pings
)
SELECT v.vessel_id, v.arrival, v.zone_code,
       epoch(v.arrival - coalesce(w.first_time, v.arrival)) / 3600 AS open_sea_hours,
       epoch(v.arrival - greatest(coalesce(w.first_time, v.arrival), s.heard_since)) / 3600 AS nearby_hours,
       epoch(v.departure - v.arrival) / 3600 AS stay_hours,
       nearby_hours + stay_hours AS turnaround_hours
FROM terminal_visits v
JOIN spells s ON s.vessel_id = v.vessel_id AND s.event_time = v.arrival
LEFT JOIN zone_runs w ON w.vessel_id = v.vessel_id AND w.next_time = v.arrival AND w.zone_code = 'OPEN_SEA'
