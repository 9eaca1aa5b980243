WITH topic_records AS (
    SELECT DISTINCT * EXCLUDE (kafka_key, raw_json), encode(kafka_key) AS key_bytes, encode(raw_json) AS value_bytes
    FROM bronze_history
)
SELECT *, true AS backfilled FROM ${silver_table} parsed
ANTI JOIN silver_history USING (kafka_topic, kafka_partition, kafka_offset)
UNION ALL BY NAME
SELECT DISTINCT *, false AS backfilled FROM silver_history
