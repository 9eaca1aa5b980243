WITH documents AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(data) THEN data::JSON END AS doc
    FROM ${feed_frames} JOIN feed_captures USING (capture_id)
), titles AS (
    SELECT *, list_reverse(json_extract(doc, '$.*'))[list_position(list_reverse(json_keys(doc)), 'title')] AS member
    FROM documents
)
SELECT * EXCLUDE (doc, member), member ->> '$' AS title,
       CASE WHEN data IS NULL OR NOT regexp_matches(data, '\S') THEN 'blank'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'non_object'
            WHEN json_type(member) <> 'VARCHAR' THEN 'bad_title'
            ELSE 'accepted' END AS outcome
FROM titles
