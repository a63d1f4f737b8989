SELECT table_schema, table_name, row_count
FROM table_inventory
WHERE table_type = 'BASE TABLE' AND table_name IN ('ENROLLMENT', 'STUDENT', 'TERM_CAL')
