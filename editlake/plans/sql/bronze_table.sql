SELECT decode(key_bytes) AS kafka_key, decode(value_bytes) AS raw_json,
       kafka_topic, kafka_partition, kafka_offset, kafka_timestamp
FROM topic_records
