WITH named AS (
    SELECT vessel_id, event_time, trim(vessel_name, ' ') AS vessel_name
    FROM track_pings
    WHERE trim(vessel_name, ' ') NOT IN ('', 'Sconosciuta')
), periods AS (
    SELECT vessel_id, vessel_name, min(event_time) AS valid_from, count(*) AS pings
    FROM (
        SELECT *, row_number() OVER (PARTITION BY vessel_id ORDER BY event_time)
                - row_number() OVER (PARTITION BY vessel_id, vessel_name ORDER BY event_time) AS run_no
        FROM named
    )
    GROUP BY vessel_id, vessel_name, run_no
)
SELECT vessel_id, valid_from,
       lead(valid_from) OVER (PARTITION BY vessel_id ORDER BY valid_from) AS valid_to,
       vessel_name, pings,
       valid_to IS NULL AS is_current
FROM periods
