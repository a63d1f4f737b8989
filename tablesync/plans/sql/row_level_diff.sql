WITH t AS (
  SELECT * FROM enrollment_tgt
  WHERE student_id IS NOT NULL AND term_code IS NOT NULL AND class_nbr IS NOT NULL AND src_sys_id IS NOT NULL
), sk AS (
  SELECT student_id, term_code, class_nbr, src_sys_id, count(*) AS sn FROM enrollment_src GROUP BY ALL
), tk AS (
  SELECT student_id, term_code, class_nbr, src_sys_id, count(*) AS tn FROM t GROUP BY ALL
), same AS (
  SELECT student_id, term_code, class_nbr, src_sys_id FROM (SELECT * FROM enrollment_src INTERSECT SELECT * FROM t)
), k AS (
  SELECT * FROM sk FULL JOIN tk USING (student_id, term_code, class_nbr, src_sys_id)
), rated AS (
  SELECT k.student_id, k.term_code, k.class_nbr, k.src_sys_id,
         CASE
           WHEN tn >= 2 THEN 'repeated'
           WHEN tn IS NULL THEN 'missing'
           WHEN sn IS NULL THEN 'extra'
           WHEN sn = 1 AND tn = 1 AND NOT EXISTS (
             SELECT 1 FROM same x
             WHERE x.student_id = k.student_id AND x.term_code = k.term_code
               AND x.class_nbr = k.class_nbr AND x.src_sys_id = k.src_sys_id) THEN 'changed'
         END AS status
  FROM k
)
SELECT * FROM rated WHERE status IS NOT NULL
