WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, kafka_timestamp) - to_minutes(unnest([0, 5])) AS window_start
    FROM ${silver_table} WHERE server_name IS NOT NULL
)
SELECT server_name, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS edits,
       coalesce(sum(size_change), 0)::BIGINT AS size_delta
FROM windowed GROUP BY ALL
