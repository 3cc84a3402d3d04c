SELECT *, (sum(arrivals - departures) OVER (PARTITION BY zone_code ORDER BY cycle_start))::BIGINT AS in_port
FROM (
    SELECT zone_code, time_bucket(INTERVAL 5 MINUTE, moment) AS cycle_start,
           count(*) FILTER (arriving) AS arrivals, count(*) FILTER (NOT arriving) AS departures
    FROM (SELECT zone_code, unnest([arrival, departure]) AS moment, unnest([true, false]) AS arriving FROM terminal_visits)
    WHERE moment IS NOT NULL
    GROUP BY ALL
)
