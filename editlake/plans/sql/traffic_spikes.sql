WITH minutes AS (
    SELECT server_name, date_trunc('minute', kafka_timestamp) AS minute, count(*) AS edits
    FROM ${distinct_edits} WHERE server_name IS NOT NULL GROUP BY ALL
)
SELECT now.*, coalesce(sum(earlier.edits), 0)::BIGINT AS previous_hour_edits, previous_hour_edits / 60 AS baseline
FROM minutes now
LEFT JOIN minutes earlier ON earlier.server_name = now.server_name
     AND earlier.minute < now.minute AND earlier.minute >= now.minute - INTERVAL 60 MINUTE
WHERE now.edits >= 4
GROUP BY now.server_name, now.minute, now.edits
HAVING now.edits >= baseline + 5 * sqrt(baseline)
