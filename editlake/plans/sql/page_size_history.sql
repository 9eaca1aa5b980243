SELECT server_name, article_title, row_number() OVER history AS version, kafka_timestamp AS valid_from,
       lead(kafka_timestamp) OVER history AS valid_to, text_size_after AS page_size, revision_after,
       revision_before = lag(revision_after) OVER history AS follows_previous,
       kafka_topic, kafka_partition, kafka_offset
FROM ${distinct_edits}
WHERE server_name IS NOT NULL AND article_title IS NOT NULL AND text_size_after IS NOT NULL
WINDOW history AS (PARTITION BY server_name, article_title
                   ORDER BY kafka_timestamp, kafka_topic, kafka_partition, kafka_offset)
