SELECT description AS terminal,
       count(*) AS calls,
       (round(avg(round(seconds / 36)))::BIGINT * 0.01)::DECIMAL(12, 2) AS mean_stay_hours,
       count(*) FILTER (seconds > 72 * 3600) AS overstays
FROM (SELECT *, epoch(coalesce(departure, TIMESTAMP '2026-02-01') - arrival) AS seconds FROM port_calls)
LEFT JOIN terminals USING (zone_code)
GROUP BY description
