SELECT date_trunc('minute', kafka_timestamp) AS minute, count(*) AS edits_per_minute FROM ${silver_table} GROUP BY ALL
