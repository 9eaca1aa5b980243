WITH edits AS MATERIALIZED ${silver_table}
SELECT 'bronze' AS table_name, count(*) AS record_count, count(*) AS key_count FROM topic_records
UNION ALL SELECT 'silver', count(*), count(*) FROM edits
UNION ALL SELECT 'gold_articles', count(*), count(DISTINCT [article_title]) FROM edits
UNION ALL SELECT 'gold_metrics', count(*), count(DISTINCT (namespace_id, change_type)) FROM edits
UNION ALL SELECT 'gold_servers', count(server_name), count(DISTINCT server_name) FROM edits
UNION ALL SELECT 'gold_minutes', count(*), count(DISTINCT date_trunc('minute', kafka_timestamp)) FROM edits
