WITH stored AS (
    SELECT 'gold_articles' AS table_name, article_title AS label, NULL::VARCHAR AS change_type, total_edits AS edits
    FROM article_partials
    UNION ALL SELECT 'gold_metrics', namespace_id::VARCHAR, change_type, event_count FROM metric_partials
    UNION ALL SELECT 'gold_servers', wiki_language, NULL, edit_count FROM server_partials
    UNION ALL SELECT 'gold_minutes', strftime(timezone('UTC', minute_start), '%Y-%m-%d %H:%M'), NULL, edits_per_minute
              FROM minute_partials
)
SELECT table_name, label, change_type, sum(edits)::BIGINT AS edits, count(*) AS folded_rows FROM stored GROUP BY ALL
