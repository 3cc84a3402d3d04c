SELECT vessel_id, arrival, zone_code,
       row_number() OVER (PARTITION BY vessel_id ORDER BY arrival) AS visit_no,
       last_seen, departure, pings,
       epoch(departure - arrival) / 3600 AS stay_hours
FROM terminal_visits
