SELECT * FROM enrollment_tgt
WHERE student_id IS NULL OR term_code IS NULL OR class_nbr IS NULL OR src_sys_id IS NULL
