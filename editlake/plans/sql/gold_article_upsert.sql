SELECT coalesce(stored.article_title, added.article_title) AS article_title,
       coalesce(stored.total_edits, 0) + coalesce(added.total_edits, 0) AS total_edits,
       coalesce(added.total_edits, 0) AS added_edits,
       CASE WHEN stored.total_edits IS NULL THEN 'inserted'
            WHEN added.total_edits IS NULL THEN 'unchanged' ELSE 'updated' END AS status
FROM ${merged_articles} stored
FULL JOIN ${edits_by_article} added ON stored.article_title IS NOT DISTINCT FROM added.article_title
