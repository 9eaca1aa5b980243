WITH totals AS (
    SELECT split_part(server_name, '.', 1) AS language_code, article_title, count(*) AS total_edits,
           count(DISTINCT editor_name) AS editors
    FROM ${distinct_edits}
    WHERE namespace_id = 0 AND change_type IN ('edit', 'new') AND article_title IS NOT NULL AND server_name IS NOT NULL
    GROUP BY ALL
)
SELECT language_code,
       row_number() OVER (PARTITION BY language_code ORDER BY total_edits DESC, article_title)::INT AS position,
       article_title, total_edits, editors
FROM totals QUALIFY position <= 10
