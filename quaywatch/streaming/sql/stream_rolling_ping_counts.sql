SELECT zone_code, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS pings, max(event_time) AS last_ping
FROM (
    SELECT zone_code, event_time, date_trunc('hour', event_time) - to_hours(unnest(range(24))) AS window_start
    FROM ais_pings
    WHERE vessel_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY zone_code, window_start
