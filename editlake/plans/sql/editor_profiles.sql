WITH named AS (
    SELECT *, count(server_name) OVER (PARTITION BY editor_name, server_name) AS on_server
    FROM ${distinct_edits} WHERE editor_name IS NOT NULL
)
SELECT editor_name, count(*) AS edits, count(*) FILTER (is_minor_edit) AS minor_edit_count,
       count(DISTINCT (server_name, article_title)) FILTER (server_name || article_title IS NOT NULL) AS pages,
       count(DISTINCT dt) AS active_days, min(kafka_timestamp) AS first_edit, max(kafka_timestamp) AS last_edit,
       sum(if(size_change > 0, size_change, 0))::BIGINT AS bytes_added,
       sum(if(size_change < 0, -size_change, 0))::BIGINT AS bytes_removed,
       first(server_name ORDER BY on_server DESC, server_name) AS main_server
FROM named GROUP BY ALL
