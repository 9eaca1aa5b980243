SELECT article_title, count(*) AS total_edits FROM ${silver_table} GROUP BY ALL
