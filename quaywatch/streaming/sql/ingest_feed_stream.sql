SELECT msg_seq AS ingest_seq, vessel_id, vessel_name, zone_code,
       lat::VARCHAR::DECIMAL(9, 6) AS lat, lon::VARCHAR::DECIMAL(9, 6) AS lon,
       event_time, strftime(event_time, '%Y-%m') AS event_month
FROM accepted_messages
