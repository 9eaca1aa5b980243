WITH RECURSIVE moves AS MATERIALIZED (
    SELECT DISTINCT server_name, title AS old_title, doc ->> '$.log_params.target' AS new_title,
           "timestamp" AS moved_at
    FROM ${topic_events}
    WHERE (doc ->> 'log_type') = 'move' AND server_name || old_title || new_title || moved_at IS NOT NULL
), successors AS MATERIALIZED (
    SELECT this.server_name, this.new_title AS final_title, this.moved_at AS reached_at,
           min({'moved_at': later.moved_at, 'title': later.new_title}) AS successor
    FROM moves this
    JOIN moves later ON later.server_name = this.server_name AND later.old_title = this.new_title
         AND later.moved_at > this.moved_at
    GROUP BY ALL
), walk AS (
    SELECT *, new_title AS final_title, moved_at AS reached_at, 1::BIGINT AS hops FROM moves
    UNION ALL
    SELECT server_name, old_title, new_title, moved_at, successor.title, successor.moved_at, hops + 1
    FROM walk JOIN successors USING (server_name, final_title, reached_at)
)
SELECT server_name, old_title, new_title, moved_at, arg_max(final_title, hops) AS final_title, max(hops) AS hops
FROM walk GROUP BY ALL
