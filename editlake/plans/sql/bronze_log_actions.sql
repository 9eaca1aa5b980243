SELECT server_name, doc ->> 'log_type' AS log_type, doc ->> 'log_action' AS log_action,
       count(*) AS events, count(*) FILTER (bot) AS bot_events, count(DISTINCT "user") AS users
FROM ${bronze_events} WHERE type = 'log' GROUP BY ALL
