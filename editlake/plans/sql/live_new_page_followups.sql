WITH edits AS MATERIALIZED ${silver_table}
SELECT made.kafka_topic, made.kafka_partition, made.kafka_offset, made.server_name, made.article_title,
       made.editor_name AS creator, made.kafka_timestamp AS created_at,
       count(later.kafka_offset) AS followups, min(later.kafka_timestamp) AS first_followup_at
FROM edits made
LEFT JOIN (SELECT * FROM edits WHERE change_type = 'edit' AND editor_name IS NOT NULL) later
     ON later.server_name = made.server_name AND later.article_title = made.article_title
     AND later.editor_name IS DISTINCT FROM made.editor_name
     AND later.kafka_timestamp BETWEEN made.kafka_timestamp AND made.kafka_timestamp + INTERVAL 1 HOUR
WHERE made.change_type = 'new' AND made.server_name IS NOT NULL AND made.article_title IS NOT NULL
GROUP BY ALL
