WITH judged AS (
    SELECT * EXCLUDE (reason), reason AS old_reason,
           CASE WHEN reason IN ('malformed', 'wrong_type', 'bad_id', 'bad_position') THEN reason
                WHEN NOT EXISTS (
                    SELECT 1 FROM coverage_boxes_revised b
                    WHERE m.lat BETWEEN b.lat_min::DOUBLE AND b.lat_max::DOUBLE
                      AND m.lon BETWEEN b.lon_min::DOUBLE AND b.lon_max::DOUBLE
                ) THEN 'outside_coverage'
                WHEN vessel_id IN (SELECT vessel_id FROM service_vessels_revised) THEN 'service_vessel'
                WHEN event_time IS NULL THEN 'bad_time' END AS new_reason
    FROM screened_messages m
    WHERE reason IS NOT NULL
), staged AS (
    SELECT msg_seq, vessel_id,
           coalesce((
               SELECT arg_min(g.zone_code, g.fence_id) FROM geofences g
               WHERE g.fence_set = 'live'
                 AND m.lat BETWEEN g.lat_min::DOUBLE AND g.lat_max::DOUBLE
                 AND m.lon BETWEEN g.lon_min::DOUBLE AND g.lon_max::DOUBLE
           ), 'OPEN_SEA') AS zone_code,
           lat::VARCHAR::DECIMAL(9, 6) AS lat, lon::VARCHAR::DECIMAL(9, 6) AS lon, event_time
    FROM judged m
    WHERE new_reason IS NULL
)
SELECT msg_seq, old_reason, new_reason, staged.* EXCLUDE (msg_seq) FROM judged LEFT JOIN staged USING (msg_seq)
