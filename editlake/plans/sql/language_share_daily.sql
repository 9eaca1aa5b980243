SELECT *, edits / sum(edits) OVER (PARTITION BY dt) AS share,
       rank() OVER (PARTITION BY dt ORDER BY edits DESC)::INT AS day_rank,
       sum(edits) OVER (PARTITION BY language_code ORDER BY dt)::BIGINT AS cumulative_edits
FROM (
    SELECT dt, split_part(server_name, '.', 1) AS language_code, count(*) AS edits
    FROM ${distinct_edits} WHERE server_name IS NOT NULL GROUP BY ALL
)
