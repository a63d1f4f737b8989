SELECT table_catalog, table_schema, table_name
FROM table_inventory
WHERE table_type = 'BASE TABLE' AND row_count = 0
