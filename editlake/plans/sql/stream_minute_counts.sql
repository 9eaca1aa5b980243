SELECT * FROM ${edits_per_minute}
