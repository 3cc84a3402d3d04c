SELECT v.vessel_id, v.arrival, v.zone_code, min(p.event_time) AS alert_time, v.last_seen, v.departure IS NOT NULL AS resolved
FROM terminal_visits v
JOIN track_pings p ON p.vessel_id = v.vessel_id AND p.event_time > v.arrival + INTERVAL 48 HOUR AND p.event_time <= v.last_seen
WHERE v.last_seen > v.arrival + INTERVAL 48 HOUR
GROUP BY ALL
