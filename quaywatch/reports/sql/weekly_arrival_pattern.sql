WITH slots AS (
    SELECT z.zone_code, d::INT AS iso_weekday, h::INT AS hour_of_day,
           count(c.call_id) AS arrivals, avg(epoch(c.departure - c.arrival)) / 3600 AS mean_stay_hours
    FROM (SELECT DISTINCT zone_code FROM port_calls WHERE zone_code <> 'OPEN_SEA') z
    CROSS JOIN range(1, 8) AS weekdays (d)
    CROSS JOIN range(24) AS clock (h)
    LEFT JOIN port_calls c ON c.zone_code = z.zone_code AND isodow(c.arrival) = d AND hour(c.arrival) = h
    GROUP BY ALL
)
SELECT zone_code, iso_weekday, hour_of_day, iso_weekday >= 6 AS is_weekend, arrivals,
       100 * arrivals / sum(arrivals) OVER (PARTITION BY zone_code) AS share_pct,
       mean_stay_hours,
       arrivals = max(arrivals) OVER (PARTITION BY zone_code) AS is_peak
FROM slots
