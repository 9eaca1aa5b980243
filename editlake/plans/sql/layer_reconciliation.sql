WITH classed AS (
    SELECT kafka_timestamp, copies,
           CASE WHEN blank THEN 'blank' WHEN bot THEN 'bot'
                WHEN (kafka_topic, kafka_partition, kafka_offset)
                     IN (SELECT (kafka_topic, kafka_partition, kafka_offset) FROM silver_history) THEN 'silver'
                ELSE 'missing' END AS class
    FROM ${bronze_events}
)
SELECT time_bucket(INTERVAL 1 HOUR, kafka_timestamp) AS hour_start, sum(copies)::BIGINT AS bronze_rows,
       count(*) AS records, count(*) FILTER (class = 'blank') AS blank_records,
       count(*) FILTER (class = 'bot') AS bot_records, count(*) FILTER (class = 'silver') AS in_silver,
       count(*) FILTER (class = 'missing') AS missing_from_silver
FROM classed GROUP BY ALL
