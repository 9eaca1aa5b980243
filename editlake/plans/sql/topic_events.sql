WITH raw_records AS ${bronze_table}
SELECT * FROM ${event_fields}
