WITH months AS (
    SELECT strftime(first_day, 'y%Y_m%m') AS partition_name, first_day::DATE AS range_start,
           (first_day + INTERVAL 1 MONTH)::DATE AS range_end
    FROM generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-04-01', INTERVAL 1 MONTH) AS provisioned (first_day)
), routed AS (
    SELECT coalesce(partition_name, 'default') AS partition_name, ingest_seq, event_time
    FROM ais_pings
    LEFT JOIN months ON event_time >= range_start AND event_time < range_end
)
SELECT partition_name, range_start, range_end, count(ingest_seq) AS row_count,
       min(event_time) AS earliest, max(event_time) AS latest
FROM (SELECT * FROM months UNION ALL SELECT 'default', NULL, NULL)
LEFT JOIN routed USING (partition_name)
GROUP BY ALL
