SELECT vessel_id, first_time AS wait_start, next_time AS wait_end, vessel_name,
       (round(epoch(next_time - first_time) / 36)::BIGINT * 0.01)::DECIMAL(12, 2) AS wait_hours
FROM zone_runs
LEFT JOIN vessels USING (vessel_id)
WHERE zone_code = 'OPEN_SEA' AND next_time IS NOT NULL
