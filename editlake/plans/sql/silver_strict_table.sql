SELECT * FROM ${silver_table} edits
ANTI JOIN ${silver_strict_quarantine} rejected USING (kafka_topic, kafka_partition, kafka_offset)
