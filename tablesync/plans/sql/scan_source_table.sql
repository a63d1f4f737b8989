SELECT * FROM student_src
