SELECT owner, table_name, column_name, column_id,
       CASE
         WHEN data_type IN ('CHAR', 'NCHAR', 'VARCHAR2', 'NVARCHAR2', 'CLOB', 'NCLOB', 'LONG') THEN 'string'
         WHEN data_type = 'NUMBER' AND data_precision IS NOT NULL
           THEN 'decimal(' || data_precision || ',' || coalesce(data_scale, 0) || ')'
         WHEN data_type = 'NUMBER' THEN 'decimal(38,10)'
         WHEN data_type IN ('FLOAT', 'BINARY_FLOAT', 'BINARY_DOUBLE') THEN 'double'
         WHEN data_type = 'DATE' OR regexp_full_match(data_type, 'TIMESTAMP\(\d+\)') THEN 'timestamp_ntz'
         WHEN regexp_full_match(data_type, 'TIMESTAMP\(\d+\) WITH (LOCAL )?TIME ZONE') THEN 'timestamp'
         WHEN data_type IN ('RAW', 'BLOB') THEN 'binary'
       END AS spark_type
FROM dict_columns
