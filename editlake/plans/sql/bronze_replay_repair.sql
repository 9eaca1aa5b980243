SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, kafka_key, raw_json, count(*) AS copies,
       timezone('UTC', kafka_timestamp)::DATE AS dt
FROM bronze_history GROUP BY ALL
