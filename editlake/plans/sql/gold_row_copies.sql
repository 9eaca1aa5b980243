-- One row for each distinct row of a Gold table, with how often it is stored.
SELECT 'gold_articles' AS table_name, batch_id, total_edits AS edits, copies
FROM (SELECT *, count(*) AS copies FROM article_partials GROUP BY ALL)
UNION ALL SELECT 'gold_metrics', batch_id, event_count, copies
FROM (SELECT *, count(*) AS copies FROM metric_partials GROUP BY ALL)
UNION ALL SELECT 'gold_servers', batch_id, edit_count, copies
FROM (SELECT *, count(*) AS copies FROM server_partials GROUP BY ALL)
UNION ALL SELECT 'gold_minutes', batch_id, edits_per_minute, copies
FROM (SELECT *, count(*) AS copies FROM minute_partials GROUP BY ALL)
