SELECT capture_id, frame_no, received_at, outcome AS reason, data
FROM ${frame_outcomes} WHERE outcome NOT IN ('blank', 'accepted')
