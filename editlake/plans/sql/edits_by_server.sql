SELECT server_name AS wiki_language, count(*) AS edit_count
FROM ${silver_table} WHERE server_name IS NOT NULL GROUP BY ALL
