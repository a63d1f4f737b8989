SELECT 'enrollment_src' AS table_name, src_sys_id, data_origin, count(*) AS row_count FROM enrollment_src GROUP BY ALL
UNION ALL
SELECT 'student_src', src_sys_id, data_origin, count(*) FROM student_src GROUP BY ALL
UNION ALL
SELECT 'enrollment_tgt', src_sys_id, data_origin, count(*) FROM enrollment_tgt GROUP BY ALL
UNION ALL
SELECT 'student_tgt', src_sys_id, data_origin, count(*) FROM student_tgt GROUP BY ALL
