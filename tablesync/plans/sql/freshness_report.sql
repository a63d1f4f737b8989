WITH stamped AS (
  SELECT table_schema, table_name,
         try_cast(nullif(regexp_extract(coalesce(comment, ''), '^Updated at (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\.$', 1), '') AS TIMESTAMP) AS last_sync
  FROM table_inventory WHERE table_type = 'BASE TABLE'
)
SELECT table_schema, table_name, last_sync,
       last_sync IS NULL OR last_sync < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 7 DAY AS stale
FROM stamped
