WITH chains AS MATERIALIZED ${page_move_chains}, next_moves AS (
    SELECT server_name, old_title, moved_at, arg_min(final_title, new_title) AS final_title FROM chains GROUP BY ALL
)
SELECT edit.server_name, coalesce(move.final_title, article_title) AS final_title, count(*) AS total_edits,
       count(*) FILTER (move.final_title <> article_title) AS carried_edits
FROM ${silver_table} edit
ASOF LEFT JOIN next_moves move
    ON edit.server_name = move.server_name AND article_title = old_title AND event_timestamp <= moved_at
    AND (event_timestamp BETWEEN 1 AND 4102444800) = (moved_at IS NOT NULL)
WHERE edit.server_name IS NOT NULL AND article_title IS NOT NULL
GROUP BY 1, 2
