SELECT article_title, total_edits AS estimated_edits, sum(total_edits) OVER ()::BIGINT AS all_edits
FROM ${edits_by_article} WHERE article_title IS NOT NULL
QUALIFY 500 * estimated_edits >= all_edits
