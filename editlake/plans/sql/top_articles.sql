SELECT row_number() OVER (ORDER BY total_edits DESC, article_title NULLS FIRST)::INT AS position, *
FROM ${merged_articles} QUALIFY position <= 10
