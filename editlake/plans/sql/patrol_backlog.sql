WITH pending AS (
    SELECT * FROM ${distinct_edits}
    WHERE server_name IS NOT NULL AND article_title IS NOT NULL AND is_patrolled IS NOT NULL
    QUALIFY NOT bool_or(is_patrolled) OVER (
        PARTITION BY server_name, article_title ORDER BY kafka_timestamp, kafka_topic, kafka_partition, kafka_offset
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
)
SELECT server_name, article_title, count(*) AS pending_edits, count(DISTINCT editor_name) AS editors,
       min(kafka_timestamp) AS pending_since, coalesce(sum(size_change), 0)::BIGINT AS net_size_change
FROM pending GROUP BY ALL
