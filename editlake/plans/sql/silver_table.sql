SELECT id AS event_id, type AS change_type, namespace AS namespace_id, title AS article_title,
       comment AS edit_summary, "timestamp" AS event_timestamp, "user" AS editor_name,
       minor AS is_minor_edit, patrolled AS is_patrolled,
       length['old'] AS text_size_before, length['new'] AS text_size_after,
       try(length['new'] - length['old']) AS size_change,
       revision['old'] AS revision_before, revision['new'] AS revision_after,
       ingestion_timestamp, server_name, kafka_topic, kafka_partition, kafka_offset, kafka_timestamp
FROM ${topic_events}
WHERE NOT blank AND bot IS NOT TRUE
