SELECT server_name, article_title, count(*) OVER page AS edits, min(kafka_timestamp) OVER page AS first_seen,
       max(kafka_timestamp) OVER page AS last_seen, revision_after AS last_revision, text_size_after AS page_size,
       editor_name AS last_editor
FROM ${silver_table}
WHERE change_type IN ('edit', 'new') AND server_name IS NOT NULL AND article_title IS NOT NULL
WINDOW page AS (PARTITION BY server_name, article_title)
QUALIFY row_number() OVER (page ORDER BY revision_after DESC NULLS LAST, kafka_timestamp DESC,
                                         kafka_topic DESC, kafka_partition DESC, kafka_offset DESC) = 1
