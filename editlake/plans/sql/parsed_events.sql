SELECT * EXCLUDE (kafka_key, raw_json, kafka_timestamp, blank, doc) FROM ${topic_events} WHERE NOT blank
