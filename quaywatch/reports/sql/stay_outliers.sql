WITH quartiles AS (
    SELECT zone_code,
           list(seconds ORDER BY seconds)[ceil(count(*) / 4)::INT] AS q1,
           list(seconds ORDER BY seconds)[ceil(3 * count(*) / 4)::INT] AS q3
    FROM completed_stays
    GROUP BY zone_code
)
SELECT call_id, vessel_id, zone_code, seconds / 3600 AS stay_hours,
       q1 / 3600 AS q1_hours, q3 / 3600 AS q3_hours, (q3 + 3 * (q3 - q1)) / 3600 AS limit_hours
FROM completed_stays
JOIN quartiles USING (zone_code)
WHERE seconds > q3 + 3 * (q3 - q1)
