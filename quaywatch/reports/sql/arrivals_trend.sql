SELECT zone_code, date_trunc('hour', arrival) AS hour_start, count(*) AS arrivals
FROM port_calls
WHERE zone_code <> 'OPEN_SEA'
GROUP BY ALL
