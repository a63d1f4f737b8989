SELECT owner, table_name, column_name, data_type,
       CASE WHEN data_type = 'VARCHAR2' THEN 'VARCHAR (16777216)' ELSE data_type END AS target_type
FROM dict_columns
