SELECT reads.connection_id, min(reads.received_at) AS first_read, max(reads.received_at) AS last_read,
       count(DISTINCT capture_id) AS captures, count(frame_no) AS frames,
       count(*) FILTER (outcome = 'blank') AS blank_frames, count(*) FILTER (outcome = 'accepted') AS sent,
       count(*) FILTER (outcome NOT IN ('blank', 'accepted')) AS errors
FROM feed_captures reads LEFT JOIN ${frame_outcomes} USING (capture_id)
GROUP BY ALL
