SELECT zone_code, count(*) AS pings, count(DISTINCT vessel_id) AS vessel_count,
       (SELECT min(t.zone_code) FROM terminals t
        WHERE translate(trim(t.zone_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            = translate(trim(p.zone_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
       ) AS suggested_code
FROM ais_pings p
WHERE zone_code IS NOT NULL AND zone_code NOT IN (SELECT zone_code FROM terminals)
GROUP BY zone_code
