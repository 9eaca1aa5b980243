SELECT minute_start AS minute, sum(edits_per_minute)::BIGINT AS edits_per_minute FROM minute_partials GROUP BY ALL
