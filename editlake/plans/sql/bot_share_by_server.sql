WITH flagged AS (
    SELECT *, "user" IS NOT NULL AND avg((bot IS TRUE)::INT) OVER (PARTITION BY "user") > 0.5 AS bot_account
    FROM ${parsed_events}
)
SELECT server_name, count(*) AS events, count(*) FILTER (bot) AS bot_events,
       count(*) FILTER (bot IS NULL) AS unflagged_events, bot_events / events AS bot_share,
       count(*) FILTER (bot_account AND bot IS NOT TRUE) AS leaked_events
FROM flagged WHERE server_name IS NOT NULL GROUP BY server_name
