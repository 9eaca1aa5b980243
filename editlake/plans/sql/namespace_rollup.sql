SELECT (3 - grouping(server_name) - grouping(namespace_id) - grouping(change_type))::INT AS depth,
       server_name, namespace_id, change_type, count(*) AS event_count, avg(is_minor_edit::INT) AS minor_rate,
       avg(is_patrolled::INT) AS patrolled_rate, sum(size_change)::BIGINT AS total_size_delta
FROM ${distinct_edits}
GROUP BY ROLLUP (server_name, namespace_id, change_type)
HAVING event_count > 0
