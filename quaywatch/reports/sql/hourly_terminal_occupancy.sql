WITH calls AS (
    SELECT call_id, zone_code, arrival, least(departure, TIMESTAMP '2026-02-01') AS ends
    FROM port_calls
    WHERE zone_code <> 'OPEN_SEA'
), call_hours AS (
    SELECT call_id, zone_code, hour_start,
           greatest(arrival, hour_start) AS since, least(ends, hour_start + INTERVAL 1 HOUR) AS till
    FROM (SELECT *, unnest(range(date_trunc('hour', arrival), ends, INTERVAL 1 HOUR)) AS hour_start FROM calls WHERE ends > arrival)
), with_company AS (
    SELECT a.call_id, a.zone_code, a.hour_start, a.since, a.till, count(*) AS present_at_start
    FROM call_hours a
    JOIN call_hours b ON b.zone_code = a.zone_code AND b.hour_start = a.hour_start AND b.since <= a.since AND a.since < b.till
    GROUP BY ALL
)
SELECT zone_code, hour_start, count(*) AS calls_present,
       sum(epoch(till - since)) / 3600 AS occupied_hours, max(present_at_start) AS peak_calls
FROM with_company
GROUP BY zone_code, hour_start
