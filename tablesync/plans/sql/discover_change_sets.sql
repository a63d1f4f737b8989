WITH files AS (
  SELECT landing_dir, file_name, size_bytes,
         CASE WHEN suffix(file_name, '_Update.csv') THEN 'update' WHEN suffix(file_name, '_Delete.csv') THEN 'delete' END AS kind
  FROM landed_file
)
SELECT landing_dir, left(file_name, length(file_name) - 11) AS table_name,
       max(CASE WHEN kind = 'update' AND size_bytes > 0 THEN file_name END) AS update_file,
       max(CASE WHEN kind = 'delete' AND size_bytes > 0 THEN file_name END) AS delete_file
FROM files WHERE kind IS NOT NULL
GROUP BY ALL
