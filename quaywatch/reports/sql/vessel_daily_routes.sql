WITH steps AS (
    SELECT vessel_id, event_time::DATE AS route_day, event_time, zone_code,
           radians(lat) AS y, radians(lon) AS x,
           radians(lag(lat) OVER w) AS y0, radians(lag(lon) OVER w) AS x0,
           lag(zone_code IGNORE NULLS) OVER w AS code_before
    FROM track_pings
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    WINDOW w AS (PARTITION BY vessel_id, event_time::DATE ORDER BY event_time)
)
SELECT vessel_id, route_day, count(*) AS pings, min(event_time) AS first_time, max(event_time) AS last_time,
       coalesce(sum(2 * 6371 * asin(sqrt(sin((y - y0) / 2) ** 2 + cos(y) * cos(y0) * sin((x - x0) / 2) ** 2))), 0) AS distance_km,
       coalesce(string_agg(zone_code, '>' ORDER BY event_time) FILTER (zone_code IS DISTINCT FROM code_before), '') AS route
FROM steps
GROUP BY vessel_id, route_day
