WITH heard AS (
    SELECT zone_code, count(*) AS pings, count(*) FILTER (is_latest) AS on_map
    FROM (
        SELECT zone_code, event_time = max(event_time) OVER (PARTITION BY vessel_id) AS is_latest
        FROM cleaned_staging
        WHERE event_time > TIMESTAMP '2026-01-31' AND event_time <= TIMESTAMP '2026-02-01'
    )
    GROUP BY zone_code
), figures AS (
    SELECT zone_code, description, coalesce(pings, 0) AS pings_24h, coalesce(on_map, 0) AS vessels_on_map,
           count(call_id) AS total_calls,
           count(departure) AS completed_calls,
           count(call_id) - count(departure) AS open_calls,
           count(*) FILTER (arrival > TIMESTAMP '2026-01-31' AND arrival <= TIMESTAMP '2026-02-01') AS arrivals_24h,
           avg(epoch(departure - arrival)) / 3600 AS mean_stay_hours
    FROM terminals
    LEFT JOIN heard USING (zone_code)
    LEFT JOIN port_calls USING (zone_code)
    WHERE zone_code <> 'OPEN_SEA'
    GROUP BY ALL
)
SELECT *, 100 * open_calls / nullif(sum(open_calls) OVER (), 0) AS occupancy_pct
FROM figures
