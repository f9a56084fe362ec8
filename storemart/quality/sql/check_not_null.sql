SELECT table_name, column_name, row_id FROM {{export_keys}} WHERE value IS NULL
