WITH bots AS (
    SELECT "user" AS editor_name, true AS by_bot FROM ${bronze_events}
    GROUP BY "user" HAVING avg((bot IS TRUE)::INT) > 0.5
), keyed AS (
    SELECT *, by_bot IS NULL AS kept,
           unnest(['gold_articles', 'gold_metrics', 'gold_servers', 'gold_minutes']) AS table_name,
           unnest([article_title, namespace_id::VARCHAR, server_name,
                   strftime(make_timestamp(epoch_us(kafka_timestamp)), '%Y-%m-%d %H:%M')]) AS label
    FROM ${distinct_edits} LEFT JOIN bots USING (editor_name)
)
SELECT table_name, label, if(table_name = 'gold_metrics', change_type, NULL) AS change_type,
       count(by_bot) AS removed_edits, (sum(1) FILTER (kept))::BIGINT AS edits,
       (sum(is_minor_edit::INT) FILTER (measured))::BIGINT AS minor_edits,
       (sum(is_patrolled::INT) FILTER (measured))::BIGINT AS patrolled_edits,
       (sum(size_change) FILTER (measured))::BIGINT AS total_size_delta,
       (sum(text_size_after) FILTER (measured))::BIGINT AS total_chars_after,
       (sum((is_minor_edit IS TRUE)::INT) FILTER (measured))::BIGINT AS minor_edit_count,
       (sum((is_patrolled IS TRUE)::INT) FILTER (measured))::BIGINT AS patrolled_edit_count
FROM (SELECT *, kept AND table_name = 'gold_metrics' AS measured FROM keyed)
WHERE table_name <> 'gold_servers' OR label IS NOT NULL
GROUP BY 1, 2, 3
