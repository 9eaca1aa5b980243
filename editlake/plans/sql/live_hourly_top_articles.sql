SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY total_edits DESC, article_title)::INT AS position,
       article_title, total_edits
FROM (
    SELECT time_bucket(INTERVAL 1 HOUR, kafka_timestamp) AS hour_start, article_title, count(*) AS total_edits
    FROM ${silver_table} WHERE article_title IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 10
