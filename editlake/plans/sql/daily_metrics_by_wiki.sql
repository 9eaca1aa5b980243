SELECT dt, server_name, count(*) AS edits, count(DISTINCT editor_name) AS editors,
       count(DISTINCT article_title) AS pages, count(*) FILTER (change_type = 'new') AS new_pages,
       count(*) FILTER (is_minor_edit) AS minor_edit_count, count(*) FILTER (is_patrolled) AS patrolled_edit_count,
       sum(if(size_change > 0, size_change, 0))::BIGINT AS bytes_added,
       sum(if(size_change < 0, -size_change, 0))::BIGINT AS bytes_removed
FROM ${distinct_edits} GROUP BY ALL
