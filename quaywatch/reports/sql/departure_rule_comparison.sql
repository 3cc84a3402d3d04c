SELECT zone_code,
       count(*) AS visits,
       count(departure) AS visit_closed,
       avg(epoch(departure - arrival)) / 3600 AS visit_mean_hours,
       count(scheduled) AS scheduled_closed,
       avg(epoch(scheduled - arrival)) / 3600 AS scheduled_mean_hours,
       count(*) FILTER (departure IS DISTINCT FROM scheduled) AS differing
FROM (
    SELECT v.*, CASE WHEN e.last_seen > v.arrival THEN e.last_seen END AS scheduled
    FROM terminal_visits v
    LEFT JOIN confirmed_exits e USING (vessel_id, zone_code)
)
GROUP BY zone_code
