WITH files AS (
  SELECT f.*,
         CASE WHEN suffix(file_name, '_Update.csv') THEN 'update' WHEN suffix(file_name, '_Delete.csv') THEN 'delete' ELSE 'ignored' END AS role
  FROM landed_file f
), named AS (
  SELECT *, CASE WHEN role <> 'ignored' THEN left(file_name, length(file_name) - 11) END AS table_name FROM files
)
SELECT n.landing_dir, n.file_name, n.role, n.table_name, n.size_bytes = 0 AS empty,
       coalesce(n.table_name IN (SELECT table_name FROM dict_columns WHERE owner = 'SRDW'), false) AS in_dictionary,
       coalesce(n.table_name IN (SELECT table_name FROM table_inventory WHERE table_type = 'BASE TABLE'), false) AS in_warehouse,
       EXISTS (SELECT 1 FROM landed_file o WHERE o.landing_dir > n.landing_dir AND o.landed_at < n.landed_at) AS late
FROM named n
