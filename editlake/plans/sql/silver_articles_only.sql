SELECT * FROM ${silver_table} WHERE namespace_id = 0 AND change_type IN ('edit', 'new')
