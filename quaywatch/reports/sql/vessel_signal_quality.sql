SELECT vessel_id,
       count(*) AS pings,
       median(gap) / 60 AS median_gap_minutes,
       max(gap) / 3600 AS longest_gap_hours,
       count(*) FILTER (gap > 24 * 3600) AS silences,
       count(*) FILTER (gap > 24 * 3600 AND zone_code = previous_zone_code AND zone_code <> 'OPEN_SEA') AS berth_silences
FROM (SELECT *, epoch(event_time - previous_time) AS gap FROM track_pings)
GROUP BY vessel_id
