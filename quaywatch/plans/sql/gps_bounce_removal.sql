WITH judged AS (
    SELECT *, lat = 0 OR lon = 0 OR abs(lat) > 90 OR abs(lon) > 180 AS invalid FROM track_pings
), steps AS (
    SELECT *,
           2 * 6371 * asin(sqrt(
               sin(radians(lat - lag(lat) OVER w) / 2) ** 2
               + cos(radians(lat)) * cos(radians(lag(lat) OVER w)) * sin(radians(lon - lag(lon) OVER w) / 2) ** 2
           )) AS km,
           epoch(event_time - lag(event_time) OVER w) / 3600 AS step_hours
    FROM judged
    WHERE NOT invalid
    WINDOW w AS (PARTITION BY vessel_id ORDER BY event_time)
)
SELECT ingest_seq, vessel_id, event_time, lat, lon, 'invalid' AS reason FROM judged WHERE invalid
UNION ALL
SELECT ingest_seq, vessel_id, event_time, lat, lon, 'bounce'
FROM (SELECT *, km > 2 AND km / step_hours > 75 AS jumped FROM steps)
QUALIFY jumped AND lead(jumped) OVER (PARTITION BY vessel_id ORDER BY event_time)
