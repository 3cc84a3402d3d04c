SELECT *,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN message_type IS DISTINCT FROM 'PositionReport' THEN 'wrong_type'
            WHEN NOT regexp_full_match(coalesce(vessel_id, ''), '[1-9][0-9]{0,19}') THEN 'bad_id'
            WHEN coalesce(lat, 0) = 0 OR coalesce(lon, 0) = 0 THEN 'bad_position'
            WHEN NOT EXISTS (
                SELECT 1 FROM coverage_boxes b
                WHERE m.lat BETWEEN b.lat_min::DOUBLE AND b.lat_max::DOUBLE
                  AND m.lon BETWEEN b.lon_min::DOUBLE AND b.lon_max::DOUBLE
            ) THEN 'outside_coverage'
            WHEN vessel_id IN (SELECT vessel_id FROM service_vessels) THEN 'service_vessel'
            WHEN event_time IS NULL THEN 'bad_time' END AS reason
FROM decoded_messages m
