WITH all_rows AS (
    SELECT table_name, coalesce(vessel_id IN (SELECT vessel_id FROM service_vessels), false) AS listed, vessel_id
    FROM (
        SELECT 'ais_pings' AS table_name, vessel_id FROM ais_pings
        UNION ALL SELECT 'port_calls', vessel_id FROM port_calls
        UNION ALL SELECT 'vessels', vessel_id FROM vessels
    )
)
SELECT table_name, count(listed) AS rows_before, count(*) FILTER (listed) AS rows_removed,
       count(*) FILTER (NOT listed) AS rows_after, count(DISTINCT vessel_id) FILTER (listed) AS vessels_removed
FROM (VALUES ('ais_pings'), ('port_calls'), ('vessels')) AS purged (table_name)
LEFT JOIN all_rows USING (table_name)
GROUP BY table_name
