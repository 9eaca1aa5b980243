SELECT (SELECT coalesce(sum(total_edits), 0)::BIGINT FROM article_partials) AS total_edits,
       (SELECT count(DISTINCT [article_title]) FROM article_partials) AS unique_articles,
       (SELECT count(DISTINCT wiki_language) FROM server_partials) AS active_languages,
       (SELECT count(*) FROM minute_partials) AS time_points,
       (SELECT count(DISTINCT minute_start) FROM minute_partials) AS distinct_minutes
