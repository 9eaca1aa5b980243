WITH edits AS MATERIALIZED ${distinct_edits}
SELECT 'gold_articles' AS table_name, article_title AS label, NULL::VARCHAR AS change_type, count(*) AS edits
FROM edits GROUP BY article_title
UNION ALL SELECT 'gold_metrics', namespace_id::VARCHAR, change_type, count(*) FROM edits GROUP BY 2, 3
UNION ALL SELECT 'gold_servers', server_name, NULL, count(*) FROM edits WHERE server_name IS NOT NULL GROUP BY 2
UNION ALL SELECT 'gold_minutes', strftime(make_timestamp(epoch_us(kafka_timestamp)), '%Y-%m-%d %H:%M'), NULL, count(*)
FROM edits GROUP BY 2
