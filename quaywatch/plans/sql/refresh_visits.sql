WITH runs (run_no, cutoff) AS (
    VALUES (1, TIMESTAMP '2026-03-03 12:00:00'), (2, TIMESTAMP '2026-03-07 12:00:00'),
           (3, TIMESTAMP '2026-03-21 12:00:00'), (4, TIMESTAMP 'infinity')
), seen AS (
    SELECT run_no, vessel_id, zone_code, event_time
    FROM ais_pings
    JOIN runs ON landed_at < cutoff
    WHERE vessel_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND event_time IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY run_no, vessel_id, event_time)
), stretches AS (
    SELECT *, max(event_time) OVER (PARTITION BY run_no, vessel_id) AS last_heard,
           row_number() OVER (PARTITION BY run_no, vessel_id ORDER BY event_time)
           - row_number() OVER (PARTITION BY run_no, vessel_id, zone_code ORDER BY event_time) AS stretch
    FROM seen
), stored AS (
    SELECT run_no, vessel_id, min(event_time) AS arrival, zone_code,
           row_number() OVER (PARTITION BY run_no, vessel_id ORDER BY min(event_time)) AS visit_no,
           max(event_time) AS last_seen, nullif(max(event_time), last_heard) AS departure, count(*) AS pings
    FROM stretches
    WHERE zone_code <> 'OPEN_SEA'
    GROUP BY run_no, vessel_id, zone_code, stretch, last_heard
)
SELECT * EXCLUDE (run_no), epoch(departure - arrival) / 3600 AS stay_hours,
       min(run_no) OVER visit AS first_run, run_no AS last_run, run_no < 4 AS retracted
FROM stored
WINDOW visit AS (PARTITION BY vessel_id, arrival)
QUALIFY run_no = max(run_no) OVER visit
