WITH calls AS (
    SELECT * FROM completed_stays WHERE seconds > 0
), limits AS (
    SELECT zone_code, ceil(5 * sum(seconds) / (4 * epoch(max(departure) - min(arrival))))::BIGINT AS load_limit
    FROM calls
    GROUP BY zone_code
), loads AS (
    SELECT m.zone_code, moment, load_limit, count(c.call_id) AS present
    FROM (SELECT zone_code, arrival AS moment FROM calls UNION SELECT zone_code, departure FROM calls) m
    JOIN limits USING (zone_code)
    LEFT JOIN calls c ON c.zone_code = m.zone_code AND c.arrival <= moment AND moment < c.departure
    GROUP BY ALL
), steps AS (
    SELECT *, lead(moment) OVER timeline AS next_moment, sum((present <= load_limit)::INT) OVER timeline AS calm_so_far
    FROM loads
    WINDOW timeline AS (PARTITION BY zone_code ORDER BY moment)
)
SELECT zone_code, min(moment) AS episode_start, max(next_moment) AS episode_end, load_limit,
       max(present) AS peak_load, epoch(max(next_moment) - min(moment)) / 3600 AS episode_hours
FROM steps
WHERE present > load_limit
GROUP BY zone_code, load_limit, calm_so_far
