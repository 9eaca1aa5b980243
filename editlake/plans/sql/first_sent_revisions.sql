SELECT * FROM silver_history WHERE server_name IS NOT NULL AND revision_after IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY server_name, revision_after
                           ORDER BY kafka_timestamp, kafka_topic, kafka_partition, kafka_offset) = 1
