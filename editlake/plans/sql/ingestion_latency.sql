WITH stamped AS (
    SELECT *, epoch_us(try_strptime(ingestion_timestamp, ['%Y-%m-%dT%H:%M:%S.%f+00:00', '%Y-%m-%dT%H:%M:%S+00:00']))
              AS ingested
    FROM ${topic_events}
    WHERE "timestamp" BETWEEN 1 AND 4102444800
      AND regexp_full_match(ingestion_timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?\+00:00')
), hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, kafka_timestamp) AS hour_start, count(*) AS events,
           list_sort(list(ingested - "timestamp" * 1000000)) AS latencies,
           max(epoch_us(kafka_timestamp) - ingested) AS max_broker_delay_us
    FROM stamped WHERE ingested IS NOT NULL GROUP BY hour_start
)
SELECT hour_start, events, latencies[ceil(events * 0.5)::BIGINT] AS median_us,
       latencies[ceil(events * 0.95)::BIGINT] AS p95_us, latencies[ceil(events * 0.99)::BIGINT] AS p99_us,
       latencies[-1] AS max_us, max_broker_delay_us
FROM hours
