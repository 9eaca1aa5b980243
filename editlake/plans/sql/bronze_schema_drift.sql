WITH members AS (
    SELECT kafka_timestamp, member.key AS field_name, arg_max(member.type, member.id) AS kind
    FROM ${bronze_events} records, json_each(records.doc) member
    GROUP BY kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, member.key
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS records, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
       field_name IN ('id', 'type', 'namespace', 'title', 'comment', 'timestamp', 'user', 'bot', 'minor',
                      'patrolled', 'length', 'revision', 'server_name', 'ingestion_timestamp') AS declared
FROM members GROUP BY ALL
