WITH stays AS (
    SELECT vessel_id, city, seconds, count(*) OVER (PARTITION BY vessel_id, city) AS city_calls
    FROM completed_stays
    JOIN terminals USING (zone_code)
    WHERE city IS NOT NULL AND vessel_id NOT IN (SELECT vessel_id FROM service_vessels)
)
SELECT vessel_id, vessel_name, first(city ORDER BY city_calls DESC, city) AS home_city,
       count(*) AS calls, max(city_calls) AS home_calls, median(seconds) / 3600 AS median_stay_hours
FROM stays
LEFT JOIN vessels USING (vessel_id)
GROUP BY vessel_id, vessel_name
HAVING calls >= 20 AND home_calls >= 0.9 * calls AND median_stay_hours <= 8
