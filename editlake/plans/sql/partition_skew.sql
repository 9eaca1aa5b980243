WITH loads AS (
    SELECT kafka_topic, kafka_partition, count(*) AS records,
           coalesce(sum(octet_length(value_bytes)), 0)::BIGINT AS total_bytes,
           count(DISTINCT key_bytes) AS distinct_keys
    FROM topic_records GROUP BY ALL
), leaders AS (
    SELECT DISTINCT ON (kafka_topic, kafka_partition) kafka_topic, kafka_partition, key_bytes, count(*) AS n
    FROM topic_records WHERE key_bytes IS NOT NULL GROUP BY ALL ORDER BY n DESC, key_bytes
)
SELECT loads.*, decode(key_bytes) AS top_key, coalesce(n, 0) AS top_key_records,
       records / avg(records) OVER (PARTITION BY kafka_topic) AS load_ratio
FROM loads LEFT JOIN leaders USING (kafka_topic, kafka_partition)
