WITH stored AS (
    SELECT 'gold_articles' AS table_name, batch_id, article_title AS label, NULL::VARCHAR AS change_type,
           total_edits AS edits
    FROM article_partials
    UNION ALL SELECT 'gold_metrics', batch_id, namespace_label, change_type, event_count FROM metric_partials
    UNION ALL SELECT 'gold_servers', batch_id, wiki_language, NULL, edit_count FROM server_partials
)
SELECT table_name, row_number() OVER shown::INT AS position, batch_id, label, change_type, edits
FROM stored
WINDOW shown AS (PARTITION BY table_name ORDER BY batch_id, edits DESC, label NULLS FIRST, change_type NULLS FIRST)
QUALIFY position <= 30
