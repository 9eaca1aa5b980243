SELECT row_number() OVER (ORDER BY edit_count DESC, wiki_language)::INT AS position,
       wiki_language, edit_count AS total_edits
FROM ${merged_servers} QUALIFY position <= 20
