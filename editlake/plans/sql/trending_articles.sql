WITH days AS (
    SELECT dt, server_name, article_title, count(*) AS edits FROM ${distinct_edits}
    WHERE namespace_id = 0 AND server_name IS NOT NULL AND article_title IS NOT NULL GROUP BY ALL
), gains AS (
    SELECT today.*, coalesce(yesterday.edits, 0) AS previous_edits, today.edits - previous_edits AS gain
    FROM days today
    LEFT JOIN days yesterday ON yesterday.dt = today.dt - 1
         AND yesterday.server_name = today.server_name AND yesterday.article_title = today.article_title
)
SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY gain DESC, server_name, article_title)::INT AS position,
       * EXCLUDE (dt)
FROM gains WHERE gain > 0 QUALIFY position <= 10
