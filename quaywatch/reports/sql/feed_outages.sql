SELECT gap_start, gap_end,
       epoch(gap_end - gap_start) / 60 AS gap_minutes,
       (SELECT count(*) FROM ais_messages
        WHERE received_at >= gap_end AND received_at < gap_end + INTERVAL 5 MINUTE) AS burst_messages
FROM (SELECT lag(received_at) OVER (ORDER BY received_at) AS gap_start, received_at AS gap_end FROM ais_messages)
WHERE gap_end > gap_start + INTERVAL 20 MINUTE
