WITH per_class AS (SELECT class_nbr, count(*) AS row_count FROM enrollment_src GROUP BY class_nbr),
ranked AS (
  SELECT class_nbr, row_count,
         CAST(row_number() OVER (ORDER BY row_count DESC, class_nbr) AS INTEGER) AS rank,
         row_count / (SELECT count(*) FROM enrollment_src) AS share
  FROM per_class
)
SELECT * FROM ranked WHERE rank <= 10
