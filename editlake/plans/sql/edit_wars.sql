SELECT server_name, article_title, least(reverting_editor, reverted_editor) AS editor_a,
       greatest(reverting_editor, reverted_editor) AS editor_b,
       count(*) FILTER (reverting_editor < reverted_editor) AS reverts_by_a,
       count(*) FILTER (reverting_editor > reverted_editor) AS reverts_by_b,
       min(reverted_at) AS first_revert, max(reverted_at) AS last_revert
FROM ${reverted_edits} GROUP BY ALL
HAVING count(*) >= 3 AND count(DISTINCT reverting_editor) = 2
