WITH latest AS (WITH g AS (SELECT * REPLACE (regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no) FROM centre_grades),
agg AS (
  SELECT candidate_id, centre_no, cert_code, spec_code, qualification_level,
         arg_max({'entry_id': entry_id, 'cag': cag, 'centre_rank': centre_rank, 'submitted_at': submitted_at},
                 (submitted_at, entry_id)) AS r,
         count(*) AS n_submissions
  FROM g GROUP BY candidate_id, centre_no, cert_code, spec_code, qualification_level
)
SELECT r.entry_id AS entry_id, candidate_id, centre_no, cert_code, spec_code, qualification_level, r.cag AS cag,
       r.centre_rank AS centre_rank, r.submitted_at AS submitted_at, n_submissions
FROM agg
),
lv AS (
  SELECT * FROM (VALUES ('A level', 'A-level'), ('AS', 'AS'), ('GCSE', 'GCSE')) AS t(level, tl)
),
rows AS (
  SELECT l.qualification_level AS level, s.subject, CASE WHEN l.qualification_level = 'A level' THEN CASE l.cag WHEN 'A*' THEN 6 WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN l.qualification_level = 'AS' THEN CASE l.cag WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN l.qualification_level = 'GCSE' THEN CASE l.cag WHEN '9' THEN 9 WHEN '8' THEN 8 WHEN '7' THEN 7 WHEN '6' THEN 6 WHEN '5' THEN 5 WHEN '4' THEN 4 WHEN '3' THEN 3 WHEN '2' THEN 2 WHEN '1' THEN 1 WHEN 'U' THEN 0 END END AS gp
  FROM latest l JOIN (SELECT DISTINCT level, spec_code, subject FROM subject_codes) s
    ON s.level = l.qualification_level AND s.spec_code = l.spec_code
  WHERE l.qualification_level IN ('A level', 'AS', 'GCSE') AND (CASE WHEN l.qualification_level = 'A level' THEN CASE l.cag WHEN 'A*' THEN 6 WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN l.qualification_level = 'AS' THEN CASE l.cag WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN l.qualification_level = 'GCSE' THEN CASE l.cag WHEN '9' THEN 9 WHEN '8' THEN 8 WHEN '7' THEN 7 WHEN '6' THEN 6 WHEN '5' THEN 5 WHEN '4' THEN 4 WHEN '3' THEN 3 WHEN '2' THEN 2 WHEN '1' THEN 1 WHEN 'U' THEN 0 END END) IS NOT NULL
),
grades AS (
  SELECT 'A level' AS level, grade, gp FROM (VALUES ('A*', 6), ('A', 5), ('B', 4), ('C', 3), ('D', 2), ('E', 1), ('U', 0)) AS gs(grade, gp)
  UNION ALL SELECT 'AS', * FROM (VALUES ('A', 5), ('B', 4), ('C', 3), ('D', 2), ('E', 1), ('U', 0))
  UNION ALL SELECT 'GCSE', * FROM (VALUES ('9', 9), ('8', 8), ('7', 7), ('6', 6), ('5', 5), ('4', 4), ('3', 3), ('2', 2), ('1', 1), ('U', 0))
),
dist AS (
  SELECT rows.level, subject, grades.grade, count(*) AS n_grades, count(*) FILTER (WHERE rows.gp >= grades.gp) / count(*) AS cag_share
  FROM rows JOIN grades ON grades.level = rows.level GROUP BY ALL
),
ts AS (
  SELECT lv.level, t.subject, t.grade, first(CASE WHEN coalesce(t.total_matched, 0) = 0 THEN NULL ELSE t.cumulative_count / t.total_matched END) AS target_share
  FROM grade_targets t JOIN lv ON t.level = lv.tl GROUP BY ALL
)
SELECT dist.*, ts.target_share FROM dist LEFT JOIN ts USING (level, subject, grade)
