WITH revisions AS ${first_sent_revisions}
SELECT server_name, b.revision_after AS reverting_revision, a.revision_after AS reverted_revision, article_title,
       b.editor_name AS reverting_editor, a.editor_name AS reverted_editor, b.kafka_timestamp AS reverted_at,
       b.event_timestamp - a.event_timestamp AS seconds_to_revert
FROM revisions a JOIN revisions b USING (server_name, article_title)
WHERE b.revision_before = a.revision_after AND a.text_size_before <> a.text_size_after
  AND b.text_size_after = a.text_size_before AND a.editor_name <> b.editor_name
