WITH RECURSIVE work AS MATERIALIZED (
    SELECT DISTINCT editor_name, [server_name, article_title] AS page FROM silver_history
    WHERE namespace_id = 0 AND change_type IN ('edit', 'new')
      AND editor_name || server_name || article_title IS NOT NULL
), labels (editor_name, community) USING KEY (editor_name) AS (
    SELECT DISTINCT editor_name, editor_name FROM work
    UNION ALL
    SELECT editor_name, min(offer)
    FROM (SELECT page, min(community) AS offer FROM labels JOIN work USING (editor_name) GROUP BY page)
    JOIN work USING (page) JOIN recurring.labels known USING (editor_name)
    WHERE offer < known.community GROUP BY editor_name
), totals AS (
    SELECT community, count(DISTINCT editor_name) AS community_editors, count(DISTINCT page) AS community_pages
    FROM labels JOIN work USING (editor_name) GROUP BY community
)
SELECT editor_name, totals.* FROM labels JOIN totals USING (community)
