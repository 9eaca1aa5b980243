WITH members AS (
    SELECT kafka_topic, kafka_partition, kafka_offset, doc ->> 'log_type' AS log_type,
           doc ->> 'log_action' AS log_action,
           CASE WHEN json_type(doc, '$.tags') = 'ARRAY' THEN doc ->> '$.tags[*]' END AS tags, filled_from
    FROM (SELECT *, 'bronze' AS filled_from FROM ${bronze_events}
          UNION ALL BY NAME SELECT *, 'topic' AS filled_from FROM ${topic_events})
)
SELECT * REPLACE (coalesce(filled_from, 'none') AS filled_from) FROM (
    FROM ${silver_table} ANTI JOIN silver_history USING (kafka_topic, kafka_partition, kafka_offset)
    JOIN (FROM members WHERE filled_from = 'topic') USING (kafka_topic, kafka_partition, kafka_offset)
    UNION ALL BY NAME
    FROM (SELECT DISTINCT * FROM silver_history)
    LEFT JOIN (FROM members WHERE filled_from = 'bronze') USING (kafka_topic, kafka_partition, kafka_offset)
)
