SELECT *,
       lag(zone_code) OVER track AS previous_zone_code,
       lag(event_time) OVER track AS previous_time,
       lead(event_time) OVER track AS next_time
FROM cleaned_staging
WHERE event_time IS NOT NULL
WINDOW track AS (PARTITION BY vessel_id ORDER BY event_time)
