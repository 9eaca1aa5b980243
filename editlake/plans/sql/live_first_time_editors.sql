SELECT editor_name, kafka_timestamp AS first_seen, server_name, article_title, count(*) OVER editor AS edits
FROM ${silver_table} live ANTI JOIN (SELECT editor_name FROM silver_history) USING (editor_name)
WHERE editor_name IS NOT NULL
WINDOW editor AS (PARTITION BY editor_name)
QUALIFY row_number() OVER (editor ORDER BY kafka_timestamp, kafka_topic, kafka_partition, kafka_offset) = 1
