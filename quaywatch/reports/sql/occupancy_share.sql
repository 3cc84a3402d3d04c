SELECT zone_code, open_calls,
       100 * open_calls / sum(open_calls) OVER () AS share_pct,
       recent_calls,
       100 * recent_calls / nullif(sum(recent_calls) OVER (), 0) AS recent_share_pct
FROM (
    SELECT zone_code, count(*) AS open_calls,
           count(*) FILTER (arrival > TIMESTAMP '2026-02-01' - INTERVAL 24 HOUR) AS recent_calls
    FROM port_calls
    WHERE departure IS NULL AND zone_code <> 'OPEN_SEA'
    GROUP BY zone_code
)
