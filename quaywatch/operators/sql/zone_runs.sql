SELECT *,
       lead(first_time) OVER (PARTITION BY vessel_id ORDER BY first_time) AS next_time,
       lead(zone_code) OVER (PARTITION BY vessel_id ORDER BY first_time) AS next_zone_code
FROM (
    SELECT vessel_id, zone_code, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS pings
    FROM (
        SELECT *, sum((zone_code IS DISTINCT FROM previous_zone_code)::INT)
                      OVER (PARTITION BY vessel_id ORDER BY event_time) AS run_no
        FROM track_pings
    )
    GROUP BY vessel_id, zone_code, run_no
)
