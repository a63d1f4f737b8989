SELECT * FROM enrollment_src WHERE data_origin <> 'D' AND src_sys_id = 'CS'
