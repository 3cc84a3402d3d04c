WITH keys AS (
    SELECT 'vessels' AS table_name, 'vessel_id' AS key_columns, vessel_id IS NULL AS has_null, count(*) AS n
    FROM vessels GROUP BY vessel_id
    UNION ALL
    SELECT 'terminals', 'zone_code', zone_code IS NULL, count(*) FROM terminals GROUP BY zone_code
    UNION ALL
    SELECT 'port_calls', 'call_id', call_id IS NULL, count(*) FROM port_calls GROUP BY call_id
    UNION ALL
    SELECT 'port_calls', 'vessel_id, arrival', vessel_id IS NULL OR arrival IS NULL, count(*)
    FROM port_calls GROUP BY vessel_id, arrival
    UNION ALL
    SELECT 'ais_pings', 'vessel_id, event_time', vessel_id IS NULL OR event_time IS NULL, count(*)
    FROM ais_pings GROUP BY vessel_id, event_time
)
SELECT table_name, key_columns,
       coalesce(sum(n), 0)::BIGINT AS rows_checked,
       coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (n > 1 AND NOT has_null) AS repeated_keys,
       coalesce(sum(n - 1) FILTER (NOT has_null), 0)::BIGINT AS surplus_rows
FROM (
    VALUES ('vessels', 'vessel_id'), ('terminals', 'zone_code'), ('port_calls', 'call_id'),
           ('port_calls', 'vessel_id, arrival'), ('ais_pings', 'vessel_id, event_time')
) AS checks (table_name, key_columns)
LEFT JOIN keys USING (table_name, key_columns)
GROUP BY ALL
