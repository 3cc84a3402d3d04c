SELECT grouping(zone_code) = 1 AS is_total, zone_code, count(*) AS pings, count(DISTINCT vessel_id) AS vessel_count
FROM cleaned_staging
WHERE event_time > TIMESTAMP '2026-03-27' - INTERVAL 24 HOUR AND event_time <= TIMESTAMP '2026-03-27'
GROUP BY ROLLUP (zone_code)
