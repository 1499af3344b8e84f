WITH lg AS (
  SELECT g.entry_id, s.subject, regexp_replace(g.centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no, g.cag, g.centre_rank
  FROM centre_grades g JOIN (SELECT DISTINCT spec_code, subject FROM subject_codes WHERE level = 'GCSE') s ON g.spec_code = s.spec_code
  WHERE g.qualification_level = 'GCSE' AND g.cag IN ('4', '3', '2', '1')
),
lst AS (SELECT subject, regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no FROM large_cohorts WHERE subject IN ('English Language', 'Mathematics')),
listed AS (SELECT subject, centre_no, count(*) AS n_listed FROM lst GROUP BY ALL)
SELECT l.subject, l.centre_no, l.n_listed, (SELECT count(*) FROM lg WHERE lg.subject = l.subject AND lg.centre_no = l.centre_no) AS n_grades
FROM listed l
