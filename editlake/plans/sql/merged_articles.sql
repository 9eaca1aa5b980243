SELECT article_title, sum(total_edits)::BIGINT AS total_edits FROM article_partials GROUP BY ALL
