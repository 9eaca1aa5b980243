WITH lines AS (
    SELECT capture_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT capture_id, regexp_split_to_array(body, '\r\n|\n|\r') AS parts FROM feed_captures)
), runs AS (
    SELECT *, count(*) FILTER (line = '') OVER (PARTITION BY capture_id ORDER BY line_no) AS run FROM lines
), fields AS (
    SELECT capture_id, line_no, dense_rank() OVER (PARTITION BY capture_id ORDER BY run)::INT AS frame_no,
           split_part(line, ':', 1) AS name, regexp_replace(line, '^[^:]*(: ?)?', '') AS value
    FROM runs WHERE line <> ''
)
SELECT capture_id, frame_no,
       coalesce(nullif(arg_max(value, line_no) FILTER (name = 'event'), ''), 'message') AS event_name,
       arg_max(value, line_no) FILTER (name = 'id') AS frame_id,
       string_agg(value, chr(10) ORDER BY line_no) FILTER (name = 'data') AS data
FROM fields GROUP BY capture_id, frame_no
