WITH report AS (
    SELECT month_start, city, zone_code,
           CASE WHEN grouping(city) = 1 THEN 'all' WHEN grouping(zone_code) = 1 THEN 'city' ELSE 'terminal' END AS report_level,
           count(*) AS calls,
           count(DISTINCT vessel_id) AS vessel_count,
           avg(seconds) / 3600 AS mean_stay_hours,
           count(*) FILTER (seconds > 48 * 3600) AS overstays
    FROM (SELECT *, date_trunc('month', arrival)::DATE AS month_start FROM completed_stays LEFT JOIN terminals USING (zone_code))
    GROUP BY month_start, ROLLUP (city, zone_code)
)
SELECT r.month_start, r.report_level, r.city, r.zone_code, r.calls, r.vessel_count, r.mean_stay_hours, r.overstays,
       coalesce(p.calls, 0) AS previous_month_calls
FROM report r
LEFT JOIN report p
  ON p.month_start = r.month_start - INTERVAL 1 MONTH AND p.report_level = r.report_level
 AND p.city IS NOT DISTINCT FROM r.city AND p.zone_code IS NOT DISTINCT FROM r.zone_code
