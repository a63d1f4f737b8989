WITH per_row AS (
  SELECT *, count(*) AS n FROM enrollment_tgt
  WHERE student_id IS NOT NULL AND term_code IS NOT NULL AND class_nbr IS NOT NULL AND src_sys_id IS NOT NULL
  GROUP BY ALL
)
SELECT student_id, term_code, class_nbr, src_sys_id, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct
FROM per_row
GROUP BY student_id, term_code, class_nbr, src_sys_id
HAVING sum(n) >= 2
