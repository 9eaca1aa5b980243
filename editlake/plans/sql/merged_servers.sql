SELECT wiki_language, sum(edit_count)::BIGINT AS edit_count FROM server_partials GROUP BY ALL
