WITH partitions (partition_name, opened_in) AS (
    VALUES ('default', 1), ('y2026_m01', 1), ('y2026_m02', 1), ('y2026_m03', 2), ('y2026_m04', 3)
), pings AS (
    SELECT partition_name AS own, opened_in AS own_from,
           CASE WHEN landed_at < TIMESTAMP '2026-01-31' THEN 1 WHEN landed_at < TIMESTAMP '2026-02-28' THEN 2 ELSE 3 END AS landed_in
    FROM ais_pings
    LEFT JOIN partitions ON partition_name = strftime(event_time, 'y%Y_m%m')
), placed AS (
    SELECT run_no, run_no = landed_in AS appended,
           if(own_from < run_no, own, 'default') AS at_first, if(own_from <= run_no, own, 'default') AS at_last
    FROM (SELECT *, unnest(range(landed_in, 4)) AS run_no FROM pings)
)
SELECT run_no::INT AS run_no, partition_name,
       count(*) FILTER (appended AND at_first = partition_name) AS rows_added,
       count(*) FILTER (at_last = partition_name) - count(*) FILTER (at_first = partition_name) AS rows_moved,
       count(*) FILTER (at_last = partition_name) AS row_count
FROM (SELECT partition_name, unnest(range(opened_in, 4)) AS run_no FROM partitions)
LEFT JOIN placed USING (run_no)
GROUP BY run_no, partition_name
