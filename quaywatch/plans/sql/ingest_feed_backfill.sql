SELECT strftime(event_time, '%Y-%m') AS event_month, zone_code,
       count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added
FROM (
    SELECT event_time, zone_code, false AS added FROM ais_pings
    UNION ALL
    SELECT event_time, zone_code, true FROM accepted_messages
)
GROUP BY ALL
