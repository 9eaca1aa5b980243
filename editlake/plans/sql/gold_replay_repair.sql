SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS rows_before, count(copies) AS rows_after,
       coalesce(sum(edits * copies), 0)::BIGINT AS edits_before, coalesce(sum(edits), 0)::BIGINT AS edits_after
FROM (VALUES ('gold_articles'), ('gold_metrics'), ('gold_servers'), ('gold_minutes')) names (table_name)
LEFT JOIN ${gold_row_copies} USING (table_name)
GROUP BY ALL
