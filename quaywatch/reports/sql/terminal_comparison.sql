SELECT zone_code, count(DISTINCT vessel_id) AS vessel_count, avg(seconds) / 3600 AS mean_stay_hours
FROM completed_stays
GROUP BY zone_code
