WITH checked AS (
    SELECT *,
           CASE WHEN arrival IS NULL THEN 'missing_arrival'
                WHEN NOT EXISTS (SELECT 1 FROM vessels v WHERE v.vessel_id = i.vessel_id) THEN 'unknown_vessel'
                WHEN NOT EXISTS (SELECT 1 FROM terminals t WHERE t.zone_code = i.zone_code) THEN 'unknown_terminal'
                WHEN departure <= arrival THEN 'bad_interval'
                WHEN EXISTS (SELECT 1 FROM port_calls c WHERE c.vessel_id = i.vessel_id AND c.arrival = i.arrival)
                THEN 'already_stored' END AS refusal
    FROM (SELECT vessel_id, zone_code, arrival, departure, count(*) AS copies FROM call_imports GROUP BY ALL) i
)
SELECT vessel_id, zone_code, arrival, departure, copies,
       coalesce(refusal, if(count(*) OVER (PARTITION BY vessel_id, arrival, refusal) > 1, 'conflict', 'loaded')) AS verdict
FROM checked
