WITH g AS (
  SELECT * REPLACE (regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no) FROM centre_grades
  QUALIFY row_number() OVER (
    PARTITION BY candidate_id, regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g'), cert_code, spec_code, qualification_level ORDER BY submitted_at DESC, entry_id DESC
  ) = 1
),
e AS (SELECT DISTINCT candidate_id, regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no, entry_code, qualification_level, lower(trim(subject_group, ' ')) AS subject FROM exam_entries),
t1 AS (SELECT g.entry_id, e.candidate_id, e.centre_no, e.entry_code FROM g JOIN e ON g.candidate_id = e.candidate_id AND g.centre_no = e.centre_no AND g.cert_code = e.entry_code),
t2 AS (
  SELECT g.entry_id, e.candidate_id, e.centre_no, e.entry_code FROM g JOIN e ON g.candidate_id = e.candidate_id AND g.centre_no = e.centre_no AND g.spec_code = e.entry_code
  WHERE g.entry_id NOT IN (SELECT entry_id FROM t1)
),
linked AS (SELECT * FROM t1 UNION ALL SELECT * FROM t2),
free AS (SELECT * FROM e ANTI JOIN linked USING (candidate_id, centre_no, entry_code)),
codes AS (
  SELECT level, spec_code AS code, lower(trim(subject, ' ')) AS subject FROM subject_codes UNION SELECT level, cert_code, lower(trim(subject, ' ')) FROM subject_codes
),
pairs AS (
  SELECT DISTINCT g.entry_id, g.qualification_level, g.centre_no, g.candidate_id, free.candidate_id AS entry_candidate_id, free.entry_code,
         levenshtein(g.candidate_id, free.candidate_id) AS edits
  FROM g JOIN codes ON codes.level = g.qualification_level AND codes.code IN (g.spec_code, g.cert_code)
  JOIN free ON free.qualification_level = g.qualification_level AND free.centre_no = g.centre_no AND free.subject = codes.subject
  WHERE g.qualification_level IN ('A level', 'AS', 'GCSE') AND g.entry_id NOT IN (SELECT entry_id FROM linked)
    AND levenshtein(g.candidate_id, free.candidate_id) <= 1
),
closest AS (SELECT * FROM pairs QUALIFY edits = min(edits) OVER (PARTITION BY entry_id))
SELECT *, count(*) OVER (PARTITION BY entry_id) AS n_options FROM closest
