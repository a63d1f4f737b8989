WITH counts AS (
  SELECT 'ENROLLMENT' AS table_name,
         (SELECT count(*) FROM enrollment_src) AS source_rows,
         (SELECT count(*) FROM enrollment_tgt) AS target_rows
  UNION ALL
  SELECT 'STUDENT', (SELECT count(*) FROM student_src), (SELECT count(*) FROM student_tgt)
)
SELECT table_name, source_rows, target_rows, source_rows - target_rows AS difference FROM counts
