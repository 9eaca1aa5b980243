WITH records AS (
    SELECT server_name, CASE WHEN regexp_full_match(id, '[0-9]{1,18}') THEN try_cast(id AS BIGINT) END AS id
    FROM topic_records LEFT JOIN ${topic_events} USING (kafka_topic, kafka_partition, kafka_offset)
), steps AS MATERIALIZED (
    SELECT server_name, id, count(*) AS copies, id - lag(id) OVER (PARTITION BY server_name ORDER BY id) - 1 AS gap
    FROM records GROUP BY server_name, id
), servers AS (
    SELECT server_name, server_name IS NOT NULL AND 2 * count(*) FILTER (gap = 0) > count(gap) AS own_counter,
           count(id) AS received_events, sum(if(id IS NULL, 0, copies - 1))::BIGINT AS resent_events,
           sum(if(id IS NULL, copies, 0))::BIGINT AS unnumbered_records,
           if(own_counter, count(*) FILTER (gap > 10000), NULL) AS id_jumps,
           if(own_counter, sum(if(gap <= 10000, gap, 0)), NULL)::BIGINT AS missing_ids
    FROM steps GROUP BY server_name
), stray_ids AS (
    SELECT DISTINCT id FROM steps ANTI JOIN (FROM servers WHERE own_counter) USING (server_name)
), misfiled AS (
    SELECT server_name, count(*) AS events
    FROM steps JOIN stray_ids ON stray_ids.id BETWEEN steps.id - gap AND steps.id - 1 WHERE gap <= 10000 GROUP BY ALL
)
SELECT servers.*, if(own_counter, coalesce(events, 0), NULL) AS misfiled_events,
       if(own_counter, greatest(0, missing_ids - coalesce(events, 0) - unnumbered_records
           - sum(if(own_counter, 0, unnumbered_records)) OVER ()), NULL)::BIGINT AS missed_at_least,
       missing_ids - coalesce(events, 0) AS missed_at_most
FROM servers LEFT JOIN misfiled USING (server_name)
