SELECT zone_code, count(*) AS total_calls, count(departure) AS completed_calls, count(*) - count(departure) AS open_calls
FROM port_calls
GROUP BY zone_code
