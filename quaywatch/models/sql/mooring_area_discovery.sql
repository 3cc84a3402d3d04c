WITH RECURSIVE still AS (
    SELECT vessel_id, floor(lat * 200)::INT AS cell_y, floor(lon * 200)::INT AS cell_x
    FROM track_pings
    WINDOW w AS (PARTITION BY vessel_id ORDER BY event_time)
    QUALIFY zone_code = 'OPEN_SEA' AND next_time <= event_time + INTERVAL 3 HOUR
        AND abs(lead(lat) OVER w - lat) <= 0.002 AND abs(lead(lon) OVER w - lon) <= 0.002
), busy AS (
    SELECT cell_y, cell_x, count(*) AS still_pings FROM still GROUP BY ALL HAVING count(*) >= 3
), reachable AS (
    SELECT cell_y, cell_x, cell_y AS area_y, cell_x AS area_x FROM busy
    UNION
    SELECT r.cell_y, r.cell_x, b.cell_y, b.cell_x
    FROM reachable r
    JOIN busy b ON b.cell_y BETWEEN r.area_y - 1 AND r.area_y + 1 AND b.cell_x BETWEEN r.area_x - 1 AND r.area_x + 1
), labelled AS (
    SELECT * FROM reachable QUALIFY row_number() OVER (PARTITION BY cell_y, cell_x ORDER BY area_y, area_x) = 1
), areas AS (
    SELECT area_y, area_x, count(DISTINCT (cell_y, cell_x)) AS area_cells, count(DISTINCT vessel_id) AS area_vessels
    FROM labelled
    JOIN still USING (cell_y, cell_x)
    GROUP BY ALL
)
SELECT cell_y, cell_x, still_pings, area_y, area_x, area_cells, area_vessels
FROM busy
JOIN labelled USING (cell_y, cell_x)
JOIN areas USING (area_y, area_x)
