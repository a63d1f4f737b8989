SELECT table_name,
       'Create or replace TABLE ' || table_name || ' ('
         || string_agg(column_name || ' ' || CASE WHEN data_type = 'VARCHAR2' THEN 'VARCHAR (16777216)' ELSE data_type END, ',' ORDER BY column_id)
         || ')' AS ddl
FROM dict_columns
WHERE owner = 'SRDW'
GROUP BY table_name
