SELECT *, epoch(departure - arrival) AS seconds
FROM port_calls
WHERE zone_code <> 'OPEN_SEA' AND departure IS NOT NULL
