SELECT table_schema, table_name, row_count,
       CAST(row_number() OVER (ORDER BY row_count DESC NULLS LAST, table_name, table_schema) AS INTEGER) AS size_rank
FROM table_inventory
WHERE table_type = 'BASE TABLE'
