WITH gaps AS (
    SELECT *, kafka_timestamp > lag(kafka_timestamp) OVER (PARTITION BY editor_name ORDER BY kafka_timestamp)
                                + INTERVAL 30 MINUTE AS after_pause
    FROM ${silver_table} WHERE editor_name IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY editor_name ORDER BY kafka_timestamp) AS session FROM gaps
)
SELECT editor_name, min(kafka_timestamp) AS session_start, max(kafka_timestamp) AS session_end, count(*) AS edits,
       coalesce(sum(size_change), 0)::BIGINT AS size_delta
FROM numbered GROUP BY editor_name, session
