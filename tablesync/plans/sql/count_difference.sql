WITH source AS (
  SELECT 'ENROLLMENT' AS table_name, count(*) AS source_rows FROM enrollment_src
  UNION ALL SELECT 'STUDENT', count(*) FROM student_src
), target AS (
  SELECT table_name,
         CASE
           WHEN table_name = 'ENROLLMENT' THEN (SELECT count(*) FROM enrollment_tgt)
           WHEN table_name = 'STUDENT' THEN (SELECT count(*) FROM student_tgt)
           ELSE row_count
         END AS target_rows
  FROM table_inventory
  WHERE table_type = 'BASE TABLE' AND table_schema = 'PUBLIC'
)
SELECT table_name, source_rows, target_rows, source_rows - target_rows AS difference
FROM source JOIN target USING (table_name)
