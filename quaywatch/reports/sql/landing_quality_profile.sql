SELECT landed_at::DATE AS landing_day,
       count(*) AS pings,
       count(*) FILTER (landed_at > event_time + INTERVAL 5 MINUTE) AS late_5m,
       count(*) FILTER (landed_at > event_time + INTERVAL 1 HOUR) AS late_1h,
       count(*) FILTER (landed_at < event_time) AS from_future,
       count(*) FILTER (NOT complete) AS incomplete,
       count(*) FILTER (complete AND copy_no > 1) AS resent,
       count(*) FILTER (complete AND event_time < time_before) AS out_of_order
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY complete, vessel_id, event_time ORDER BY ingest_seq) AS copy_no,
           lag(event_time) OVER (PARTITION BY complete, vessel_id ORDER BY ingest_seq) AS time_before
    FROM (
        SELECT *, vessel_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND event_time IS NOT NULL AS complete
        FROM ais_pings
    )
)
GROUP BY landing_day
