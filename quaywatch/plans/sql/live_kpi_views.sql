WITH refreshed AS (
    SELECT vessel_id, zone_code, arrival, coalesce(departure, CASE WHEN last_seen > arrival THEN last_seen END) AS departure
    FROM (
        SELECT vessel_id, zone_code, arrival, departure FROM port_calls
        UNION ALL
        SELECT vessel_id, zone_code, arrival, NULL FROM terminal_visits ANTI JOIN port_calls USING (vessel_id, arrival)
    )
    LEFT JOIN confirmed_exits USING (vessel_id, zone_code)
), calls AS (
    SELECT 'before' AS phase, zone_code, departure, epoch(coalesce(departure, TIMESTAMP '2026-02-01') - arrival) / 3600 AS stay,
           vessel_id IN (SELECT vessel_id FROM vessels) AND zone_code IN (SELECT zone_code FROM terminals) AS registered
    FROM port_calls
    UNION ALL
    SELECT 'after', zone_code, departure, epoch(coalesce(departure, TIMESTAMP '2026-03-27') - arrival) / 3600,
           vessel_id IN (SELECT vessel_id FROM vessels UNION SELECT vessel_id FROM cleaned_staging)
           AND zone_code IN (SELECT zone_code FROM terminals UNION SELECT zone_code FROM cleaned_staging)
    FROM refreshed
), stays AS (
    SELECT * FROM calls WHERE zone_code <> 'OPEN_SEA'
), shown AS (
    SELECT phase, 'stays' AS view_name, stay FROM stays
    UNION ALL SELECT phase, 'presence', stay FROM stays WHERE departure IS NULL AND registered
    UNION ALL SELECT phase, 'overstay', stay FROM stays WHERE departure IS NULL AND stay > 48
    UNION ALL SELECT phase, 'anchorage', stay FROM calls WHERE zone_code = 'OPEN_SEA'
    UNION ALL SELECT phase, 'comparison', avg(stay) FROM stays WHERE departure IS NOT NULL GROUP BY phase, zone_code
    UNION ALL
    SELECT phase, unnest(['stays', 'presence', 'overstay', 'anchorage', 'comparison']), NULL
    FROM (VALUES ('before'), ('after')) phases (phase)
)
SELECT phase, view_name, count(stay) AS row_count, coalesce(sum(stay), 0) AS total_hours FROM shown GROUP BY phase, view_name
