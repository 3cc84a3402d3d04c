WITH runs (run_no, cutoff) AS (
    VALUES (1, TIMESTAMP '2026-02-15'), (2, TIMESTAMP '2026-03-01'), (3, TIMESTAMP '2026-03-15'), (4, TIMESTAMP 'infinity')
), seen AS (
    SELECT run_no, vessel_id, zone_code, event_time
    FROM ais_pings
    JOIN runs ON landed_at < cutoff
    WHERE vessel_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND event_time IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY run_no, vessel_id, event_time)
), at_terminals AS (
    SELECT *,
           zone_code IS DISTINCT FROM lag(zone_code) OVER (PARTITION BY run_no, vessel_id ORDER BY event_time) AS entered,
           event_time < max(event_time) FILTER (zone_code = 'OPEN_SEA') OVER (PARTITION BY run_no, vessel_id) AS confirmed
    FROM seen
    QUALIFY zone_code <> 'OPEN_SEA'
), calls AS (
    SELECT *
    FROM (
        SELECT call_id, vessel_id, zone_code, arrival, departure, 0 AS added_in_run FROM port_calls
        UNION ALL
        SELECT NULL, vessel_id, zone_code, event_time, NULL, run_no FROM at_terminals WHERE entered
    )
    QUALIFY added_in_run = min(added_in_run) OVER (PARTITION BY vessel_id, arrival)
), exits AS (
    SELECT run_no, vessel_id, zone_code, max(event_time) AS last_seen FROM at_terminals WHERE confirmed GROUP BY ALL
)
SELECT c.vessel_id, c.zone_code, c.arrival, coalesce(c.departure, arg_min(e.last_seen, e.run_no)) AS departure,
       c.added_in_run, min(e.run_no) AS closed_in_run
FROM calls c
LEFT JOIN exits e
  ON c.departure IS NULL AND e.vessel_id = c.vessel_id AND e.zone_code = c.zone_code
 AND e.run_no >= c.added_in_run AND e.last_seen > c.arrival
GROUP BY c.call_id, c.vessel_id, c.zone_code, c.arrival, c.departure, c.added_in_run
