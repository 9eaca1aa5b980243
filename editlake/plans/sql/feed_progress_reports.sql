SELECT count(*) FILTER (outcome = 'accepted') OVER so_far AS sent,
       count(*) FILTER (outcome NOT IN ('blank', 'accepted')) OVER so_far AS errors,
       received_at, coalesce(title, '?') AS last_title
FROM ${frame_outcomes}
WINDOW so_far AS (ORDER BY received_at, capture_id, frame_no)
QUALIFY outcome = 'accepted' AND sent % 100 = 0
