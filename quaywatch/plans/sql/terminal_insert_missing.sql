SELECT zone_code, description, city, false AS is_new FROM terminals
UNION ALL
SELECT DISTINCT zone_code, zone_code, 'Da definire', true
FROM cleaned_staging
WHERE zone_code <> 'OPEN_SEA' AND zone_code NOT IN (SELECT zone_code FROM terminals)
