WITH kept AS (
    SELECT vessel_id, event_time, arg_max(zone_code, msg_seq) AS zone_code FROM accepted_messages GROUP BY ALL
), marked AS (
    SELECT *,
           zone_code IS DISTINCT FROM lag(zone_code) OVER (PARTITION BY vessel_id ORDER BY event_time) AS entered,
           event_time < max(event_time) FILTER (zone_code = 'OPEN_SEA') OVER (PARTITION BY vessel_id) AS confirmed
    FROM kept
), timed AS (
    SELECT *, epoch(max(event_time) FILTER (confirmed) OVER (PARTITION BY vessel_id, zone_code) - event_time) AS seconds
    FROM marked
)
SELECT zone_code, count(*) AS total_calls,
       count(*) - count(*) FILTER (seconds > 0) AS open_calls,
       count(DISTINCT vessel_id) FILTER (seconds > 0) AS closed_vessels,
       avg(seconds) FILTER (seconds > 0) / 3600 AS mean_stay_hours
FROM timed
WHERE entered AND zone_code <> 'OPEN_SEA'
GROUP BY zone_code
