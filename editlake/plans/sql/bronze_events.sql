WITH raw_records AS (SELECT *, count(*) AS copies FROM bronze_history GROUP BY ALL)
SELECT * FROM ${event_fields}
