WITH counts AS (
    SELECT server_name, isodow(utc) AS weekday, hour(utc) AS hour_of_day, count(*) AS n
    FROM ${distinct_edits} WHERE server_name IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(24))::INT AS hour_of_day
    FROM (SELECT server_name, unnest(range(1, 8))::INT AS weekday FROM (SELECT DISTINCT server_name FROM counts))
)
SELECT grid.*, coalesce(n, 0) AS edits, edits / sum(n) OVER (PARTITION BY server_name) AS share
FROM grid LEFT JOIN counts USING (server_name, weekday, hour_of_day)
