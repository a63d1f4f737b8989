WITH named AS (
  SELECT DISTINCT left(file_name, length(file_name) - 11) AS table_name
  FROM landed_file
  WHERE suffix(file_name, '_Update.csv') OR suffix(file_name, '_Delete.csv')
), ddl AS (
  SELECT table_name,
         'Create or replace TABLE ' || table_name || ' ('
           || string_agg(column_name || ' ' || CASE WHEN data_type = 'VARCHAR2' THEN 'VARCHAR (16777216)' ELSE data_type END, ',' ORDER BY column_id)
           || ')' AS ddl
  FROM dict_columns WHERE owner = 'SRDW' GROUP BY table_name
)
SELECT n.table_name, d.ddl,
       n.table_name IN (SELECT table_name FROM table_inventory WHERE table_type = 'BASE TABLE') AS in_warehouse
FROM named n LEFT JOIN ddl d USING (table_name)
