SELECT zone_code, time_bucket(INTERVAL 5 MINUTE, arrival) AS cycle_start, count(*) AS arrivals
FROM port_calls
WHERE zone_code <> 'OPEN_SEA'
GROUP BY ALL
