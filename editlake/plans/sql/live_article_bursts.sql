SELECT server_name, article_title, time_bucket(INTERVAL 10 MINUTE, kafka_timestamp) AS window_start,
       count(*) AS edits, count(DISTINCT editor_name) AS editors
FROM ${silver_table} WHERE server_name IS NOT NULL AND article_title IS NOT NULL
GROUP BY ALL HAVING edits >= 5 AND editors >= 3
