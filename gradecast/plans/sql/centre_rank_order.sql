WITH ro AS (
  SELECT entry_id, qualification_level, regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no, spec_code, cag,
         CASE WHEN qualification_level = 'A level' THEN CASE cag WHEN 'A*' THEN 6 WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN qualification_level = 'AS' THEN CASE cag WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN qualification_level = 'GCSE' THEN CASE cag WHEN '9' THEN 9 WHEN '8' THEN 8 WHEN '7' THEN 7 WHEN '6' THEN 6 WHEN '5' THEN 5 WHEN '4' THEN 4 WHEN '3' THEN 3 WHEN '2' THEN 2 WHEN '1' THEN 1 WHEN 'U' THEN 0 END END AS points, centre_rank
  FROM centre_grades WHERE spec_code IS NOT NULL AND (CASE WHEN qualification_level = 'A level' THEN CASE cag WHEN 'A*' THEN 6 WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN qualification_level = 'AS' THEN CASE cag WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN qualification_level = 'GCSE' THEN CASE cag WHEN '9' THEN 9 WHEN '8' THEN 8 WHEN '7' THEN 7 WHEN '6' THEN 6 WHEN '5' THEN 5 WHEN '4' THEN 4 WHEN '3' THEN 3 WHEN '2' THEN 2 WHEN '1' THEN 1 WHEN 'U' THEN 0 END END) IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY qualification_level, centre_no, spec_code
                               ORDER BY points DESC, centre_rank ASC NULLS LAST, entry_id) AS cohort_rank,
         count(*) OVER (PARTITION BY qualification_level, centre_no, spec_code) AS cohort_size
  FROM ro
)
SELECT *, (cohort_rank - 0.5) / cohort_size AS rho FROM ranked
