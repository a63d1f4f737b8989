SELECT table_schema, table_name,
       CASE
         WHEN table_schema = 'PUBLIC' AND table_name = 'ENROLLMENT' THEN (SELECT count(*) FROM enrollment_tgt)
         WHEN table_schema = 'PUBLIC' AND table_name = 'STUDENT' THEN (SELECT count(*) FROM student_tgt)
         ELSE row_count
       END AS row_count
FROM table_inventory
WHERE table_type = 'BASE TABLE'
