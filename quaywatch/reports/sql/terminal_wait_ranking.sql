SELECT next_zone_code AS zone_code,
       count(*) AS waits,
       count(*) FILTER (seconds > 3600) AS long_waits,
       avg(seconds) / 3600 AS mean_wait_hours,
       median(seconds) / 3600 AS median_wait_hours,
       rank() OVER (ORDER BY avg(seconds) DESC) AS wait_rank
FROM (SELECT next_zone_code, epoch(next_time - first_time) AS seconds FROM zone_runs WHERE zone_code = 'OPEN_SEA')
WHERE next_zone_code IS NOT NULL
GROUP BY next_zone_code
