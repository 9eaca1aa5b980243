-- The rows of a relation called raw_records, with their JSON object as doc and the declared members read from it.
WITH documents AS (
    SELECT *,
           coalesce(NOT regexp_matches(raw_json, '[^ \t\r\n]'), true) AS blank,
           CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc
    FROM raw_records
), numbers AS (
    SELECT *,
           list_transform(
               json_extract(doc, ['$.namespace', '$.timestamp', '$.length.old', '$.length.new',
                                  '$.revision.old', '$.revision.new']),
               lambda member: CASE WHEN json_type(member) IN ('BIGINT', 'UBIGINT') THEN try_cast(member AS BIGINT) END
           ) AS n
    FROM documents
)
SELECT * EXCLUDE (n),
       doc ->> 'id' AS id,
       doc ->> 'type' AS type,
       n[1] AS namespace,
       doc ->> 'title' AS title,
       doc ->> 'comment' AS comment,
       n[2] AS "timestamp",
       doc ->> 'user' AS "user",
       CASE WHEN json_type(doc, '$.bot') = 'BOOLEAN' THEN (doc ->> 'bot') = 'true' END AS bot,
       CASE WHEN json_type(doc, '$.minor') = 'BOOLEAN' THEN (doc ->> 'minor') = 'true' END AS minor,
       CASE WHEN json_type(doc, '$.patrolled') = 'BOOLEAN' THEN (doc ->> 'patrolled') = 'true' END AS patrolled,
       CASE WHEN json_type(doc, '$.length') = 'OBJECT' THEN {'old': n[3], 'new': n[4]} END AS length,
       CASE WHEN json_type(doc, '$.revision') = 'OBJECT' THEN {'old': n[5], 'new': n[6]} END AS revision,
       doc ->> 'server_name' AS server_name,
       doc ->> 'ingestion_timestamp' AS ingestion_timestamp
FROM numbers
