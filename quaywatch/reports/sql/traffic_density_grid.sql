WITH placed AS (
    SELECT *, floor(lat * 100)::INT AS cell_y, floor(lon * 100)::INT AS cell_x
    FROM track_pings
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT cell_y, cell_x, count(*) AS pings,
       count(DISTINCT vessel_id) AS vessel_count,
       count(DISTINCT (vessel_id, event_time::DATE)) AS vessel_days,
       first(zone_code ORDER BY zone_pings DESC, zone_code) AS main_zone_code
FROM (SELECT *, count(zone_code) OVER (PARTITION BY cell_y, cell_x, zone_code) AS zone_pings FROM placed)
GROUP BY cell_y, cell_x
