WITH lags AS (
    SELECT kafka_topic, kafka_partition, greatest(max("timestamp") OVER earlier - "timestamp", 0) AS lateness
    FROM ${parsed_events} WHERE "timestamp" BETWEEN 1 AND 4102444800
    WINDOW earlier AS (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT kafka_topic, kafka_partition, count(*) AS events, count(*) FILTER (lateness > 0) AS out_of_order,
       count(*) FILTER (lateness > 10) AS over_10_seconds, count(*) FILTER (lateness > 60) AS over_1_minute,
       count(*) FILTER (lateness > 600) AS over_10_minutes, count(*) FILTER (lateness > 3600) AS over_1_hour,
       max(lateness) AS max_lateness_seconds
FROM lags GROUP BY ALL
