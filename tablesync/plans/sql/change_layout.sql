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
), tables AS (SELECT DISTINCT owner, table_name FROM dict_columns),
k AS (SELECT k.* FROM keys k JOIN tables USING (owner, table_name)),
n AS (SELECT owner, table_name, count(*) AS nk FROM k GROUP BY ALL),
rest AS (
  SELECT c.owner, c.table_name, c.column_name,
         row_number() OVER (PARTITION BY c.owner, c.table_name ORDER BY c.column_id) AS pos
  FROM dict_columns c
  WHERE NOT EXISTS (SELECT 1 FROM keys x WHERE x.owner = c.owner AND x.table_name = c.table_name AND x.column_name = c.column_name)
)
SELECT owner, table_name, position, column_name, true AS is_key FROM k
UNION ALL
SELECT r.owner, r.table_name, CAST(r.pos + coalesce(n.nk, 0) AS INTEGER), r.column_name, false
FROM rest r LEFT JOIN n USING (owner, table_name)
