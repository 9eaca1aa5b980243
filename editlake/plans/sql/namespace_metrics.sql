SELECT namespace_id, change_type, count(*) AS event_count,
       sum(is_minor_edit::INT)::BIGINT AS minor_edits, sum(is_patrolled::INT)::BIGINT AS patrolled_edits,
       try_cast(sum(size_change) AS BIGINT) AS total_size_delta,
       try_cast(sum(text_size_after) AS BIGINT) AS total_chars_after,
       count(*) FILTER (is_minor_edit) AS minor_edit_count, count(*) FILTER (is_patrolled) AS patrolled_edit_count,
       namespace_id::VARCHAR AS namespace_label
FROM ${silver_table}
GROUP BY namespace_id, change_type
