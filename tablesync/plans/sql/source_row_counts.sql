SELECT 'ENROLLMENT' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE data_origin <> 'D' AND src_sys_id = 'CS') AS live_row_count
FROM enrollment_src
UNION ALL
SELECT 'STUDENT', count(*), count(*) FILTER (WHERE data_origin <> 'D' AND src_sys_id = 'CS')
FROM student_src
