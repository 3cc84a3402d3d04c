SELECT vessel_id,
       lag(zone_code) OVER voyage AS from_zone_code,
       zone_code AS to_zone_code,
       epoch(arrival - lag(departure) OVER voyage) AS transit_seconds
FROM port_calls
WHERE zone_code <> 'OPEN_SEA'
WINDOW voyage AS (PARTITION BY vessel_id ORDER BY arrival, call_id)
QUALIFY from_zone_code IS NOT NULL
