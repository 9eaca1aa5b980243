SELECT split_part(server_name, '.', 1) AS language_code, count(*) AS edit_count, count(DISTINCT server_name) AS servers
FROM ${silver_table} WHERE server_name IS NOT NULL GROUP BY ALL
