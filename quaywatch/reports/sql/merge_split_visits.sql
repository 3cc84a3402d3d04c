WITH flagged AS (
    SELECT *, coalesce(zone_code = lag(zone_code) OVER w AND arrival <= lag(last_seen) OVER w + INTERVAL 3 HOUR, false) AS joined
    FROM terminal_visits
    WINDOW w AS (PARTITION BY vessel_id ORDER BY arrival)
)
SELECT vessel_id, min(arrival) AS arrival, zone_code, max(last_seen) AS last_seen,
       CASE WHEN count(departure) = count(*) THEN max(departure) END AS departure,
       count(*) AS visits, sum(pings)::BIGINT AS pings
FROM (SELECT *, sum((NOT joined)::INT) OVER (PARTITION BY vessel_id ORDER BY arrival) AS call_no FROM flagged)
GROUP BY vessel_id, zone_code, call_no
