WITH e AS (
  SELECT src_sys_id, student_id, term_code, class_nbr, enrl_status, grade, units, grade_points, enrl_added, last_upd, data_origin, remark, 1 AS s, 0 AS t FROM enrollment_src
  UNION ALL SELECT src_sys_id, student_id, term_code, class_nbr, enrl_status, grade, units, grade_points, enrl_added, last_upd, data_origin, remark, 0, 1 FROM enrollment_tgt
), eg AS (SELECT sum(s) AS s, sum(t) AS t FROM e GROUP BY src_sys_id, student_id, term_code, class_nbr, enrl_status, grade, units, grade_points, enrl_added, last_upd, data_origin, remark),
st AS (
  SELECT student_id, src_sys_id, first_name, last_name, pref_name, birth_date, email, phone, country_code, total_units, data_origin, last_upd, 1 AS s, 0 AS t FROM student_src
  UNION ALL SELECT student_id, src_sys_id, first_name, last_name, pref_name, birth_date, email, phone, country_code, total_units, data_origin, last_upd, 0, 1 FROM student_tgt
), sg AS (SELECT sum(s) AS s, sum(t) AS t FROM st GROUP BY student_id, src_sys_id, first_name, last_name, pref_name, birth_date, email, phone, country_code, total_units, data_origin, last_upd)
SELECT 'ENROLLMENT' AS table_name, sum(s)::BIGINT AS source_rows, sum(t)::BIGINT AS target_rows,
       count(*) FILTER (WHERE s <> t) = 0 AS same_rows
FROM eg
UNION ALL
SELECT 'STUDENT', sum(s)::BIGINT, sum(t)::BIGINT, count(*) FILTER (WHERE s <> t) = 0 FROM sg
