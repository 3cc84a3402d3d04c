WITH judged AS (
    SELECT vessel_id, MAP {
        'unknown_vessel': vessel_id NOT IN (SELECT vessel_id FROM vessels),
        'unknown_terminal': zone_code NOT IN (SELECT zone_code FROM terminals),
        'bad_interval': departure <= arrival,
        'open_sea_call': zone_code = 'OPEN_SEA',
        'superseded_open_call': departure IS NULL AND arrival < max(arrival) OVER (PARTITION BY vessel_id),
        'shared_departure': count(departure) OVER (PARTITION BY vessel_id, departure) > 1
    } AS fails
    FROM port_calls
)
SELECT check_name,
       count(vessel_id) AS violations,
       count(DISTINCT vessel_id) AS vessel_count,
       (SELECT count(*) FROM port_calls) AS calls_checked
FROM unnest(['unknown_vessel', 'unknown_terminal', 'bad_interval', 'open_sea_call', 'superseded_open_call', 'shared_departure'])
     AS checks (check_name)
LEFT JOIN judged ON fails[check_name]
GROUP BY check_name
