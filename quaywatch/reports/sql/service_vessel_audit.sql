SELECT s.vessel_id, s.kind,
       count(m.msg_seq) AS messages,
       min(m.received_at) AS first_received,
       max(m.received_at) AS last_received,
       100 * count(m.msg_seq) / (SELECT nullif(count(*), 0) FROM ais_messages) AS feed_pct,
       (SELECT count(*) FROM ais_pings p WHERE p.vessel_id = s.vessel_id) AS staged_pings
FROM service_vessels s
LEFT JOIN decoded_messages m ON m.vessel_id = s.vessel_id
GROUP BY s.vessel_id, s.kind
