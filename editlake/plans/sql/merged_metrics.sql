SELECT namespace_id, change_type,
       sum(COLUMNS(* EXCLUDE (batch_id, namespace_id, change_type, namespace_label)))::BIGINT,
       namespace_id::VARCHAR AS namespace_label
FROM metric_partials GROUP BY namespace_id, change_type
