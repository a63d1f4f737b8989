WITH idx AS (
  SELECT c.table_owner AS owner, c.table_name, c.column_name, c.index_name, c.column_position
  FROM dict_index_columns c
  JOIN dict_indexes i ON c.index_owner = i.owner AND c.index_name = i.index_name
  WHERE i.uniqueness = 'UNIQUE'
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY owner, table_name, column_name ORDER BY index_name, column_position) AS rn
  FROM idx
), keys AS (
  SELECT owner, table_name, column_name, index_name,
         CAST(row_number() OVER (PARTITION BY owner, table_name ORDER BY index_name, column_position) AS INTEGER) AS position
  FROM firsts WHERE rn = 1
)
SELECT owner, table_name, index_name, column_name FROM keys k
WHERE NOT EXISTS (SELECT 1 FROM dict_columns c WHERE c.owner = k.owner AND c.table_name = k.table_name AND c.column_name = k.column_name)
