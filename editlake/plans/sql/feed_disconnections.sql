WITH connections AS (
    SELECT connection_id, min(received_at) AS first_read, max(received_at) AS last_read FROM feed_captures GROUP BY ALL
)
SELECT max(earlier.last_read) AS lost_at, later.first_read AS regained_at,
       (epoch_us(later.first_read) - epoch_us(max(earlier.last_read))) / 1e6 AS seconds,
       later.connection_id AS next_connection_id
FROM connections later
JOIN connections earlier ON (earlier.first_read, earlier.connection_id) < (later.first_read, later.connection_id)
GROUP BY later.connection_id, later.first_read HAVING lost_at < regained_at
