SELECT kafka_topic, kafka_partition, lag(kafka_offset) OVER along + 1 AS first_missing,
       kafka_offset - 1 AS last_missing, kafka_offset - first_missing AS missing_records,
       lag(kafka_timestamp) OVER along AS time_before, kafka_timestamp AS time_after
FROM topic_records
WINDOW along AS (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset)
QUALIFY missing_records > 0
