SELECT DISTINCT *, timezone('UTC', kafka_timestamp) AS utc, timezone('UTC', kafka_timestamp)::DATE AS dt
FROM silver_history
