WITH seen AS (
    SELECT side, vessel_id, zone_code, event_time
    FROM ais_pings
    JOIN (VALUES ('old'), ('new')) AS sides (side) ON side = 'new' OR landed_at <= event_time + INTERVAL 1 HOUR
    WHERE vessel_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND event_time IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY side, vessel_id, event_time)
), visits AS (
    SELECT side, vessel_id, zone_code, min(event_time) AS arrival, nullif(max(event_time), last_heard) AS departure
    FROM (
        SELECT *, max(event_time) OVER (PARTITION BY side, vessel_id) AS last_heard,
               row_number() OVER (PARTITION BY side, vessel_id ORDER BY event_time)
             - row_number() OVER (PARTITION BY side, vessel_id, zone_code ORDER BY event_time) AS run_no
        FROM seen
    )
    WHERE zone_code <> 'OPEN_SEA'
    GROUP BY side, vessel_id, zone_code, run_no, last_heard
)
SELECT vessel_id, arrival,
       CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.zone_code AS old_zone_code, n.zone_code AS new_zone_code, o.departure AS old_departure, n.departure AS new_departure
FROM (SELECT * FROM visits WHERE side = 'old') o
FULL JOIN (SELECT * FROM visits WHERE side = 'new') n USING (vessel_id, arrival)
WHERE o.zone_code IS DISTINCT FROM n.zone_code OR o.departure IS DISTINCT FROM n.departure
