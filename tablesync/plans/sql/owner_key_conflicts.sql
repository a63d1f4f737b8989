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
SELECT b.table_name, b.column_name, min(b.owner) AS other_owner
FROM keys b
WHERE b.table_name IN (SELECT table_name FROM dict_columns WHERE owner = 'SRDW')
  AND NOT EXISTS (SELECT 1 FROM keys s WHERE s.owner = 'SRDW' AND s.table_name = b.table_name AND s.column_name = b.column_name)
GROUP BY b.table_name, b.column_name
