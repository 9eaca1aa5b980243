SELECT timezone('UTC', kafka_timestamp)::DATE AS dt, sum(copies)::BIGINT AS stored_rows, count(*) AS records,
       count(*) FILTER (
           coalesce(event_id, change_type, article_title, edit_summary, editor_name, ingestion_timestamp,
                    server_name) IS NULL
           AND coalesce(namespace_id, event_timestamp, text_size_before, text_size_after, size_change,
                        revision_before, revision_after) IS NULL
           AND coalesce(is_minor_edit, is_patrolled) IS NULL
       ) AS empty_records,
       count(*) - count(nullif(article_title, '')) AS missing_title,
       count(*) - count(nullif(editor_name, '')) AS missing_editor,
       count(*) - count(nullif(server_name, '')) AS missing_server,
       count(*) FILTER (change_type = 'edit' AND size_change IS NULL) AS missing_size,
       count(server_name || event_id)
           - count(DISTINCT (server_name, event_id)) FILTER (server_name || event_id IS NOT NULL) AS resent_records
FROM (SELECT *, count(*) AS copies FROM silver_history GROUP BY ALL)
GROUP BY dt
