SELECT kafka_topic, kafka_partition, kafka_offset,
       CASE WHEN blank THEN 'empty' WHEN doc IS NULL THEN 'malformed' ELSE 'wrong_type' END AS reason, raw_json
FROM ${topic_events}
WHERE doc IS NULL
   OR (json_type(doc, '$.namespace') <> 'NULL' AND namespace IS NULL)
   OR (json_type(doc, '$.timestamp') <> 'NULL' AND "timestamp" IS NULL)
   OR (json_type(doc, '$.bot') <> 'NULL' AND bot IS NULL)
   OR (json_type(doc, '$.minor') <> 'NULL' AND minor IS NULL)
   OR (json_type(doc, '$.patrolled') <> 'NULL' AND patrolled IS NULL)
   OR (json_type(doc, '$.length') <> 'NULL' AND length IS NULL)
   OR (json_type(doc, '$.length.old') <> 'NULL' AND length['old'] IS NULL)
   OR (json_type(doc, '$.length.new') <> 'NULL' AND length['new'] IS NULL)
   OR (json_type(doc, '$.revision') <> 'NULL' AND revision IS NULL)
   OR (json_type(doc, '$.revision.old') <> 'NULL' AND revision['old'] IS NULL)
   OR (json_type(doc, '$.revision.new') <> 'NULL' AND revision['new'] IS NULL)
