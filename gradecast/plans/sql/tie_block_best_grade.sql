WITH lg AS (
  SELECT g.entry_id, s.subject, regexp_replace(g.centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no, g.cag, g.centre_rank
  FROM centre_grades g JOIN (SELECT DISTINCT spec_code, subject FROM subject_codes WHERE level = 'GCSE') s ON g.spec_code = s.spec_code
  WHERE g.qualification_level = 'GCSE' AND g.cag IN ('4', '3', '2', '1')
),
lst AS (SELECT subject, regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no FROM large_cohorts WHERE subject IN ('English Language', 'Mathematics')),
rows AS (
  SELECT lg.*, CAST(ceil(centre_rank / 10.0) AS BIGINT) AS block,
         CASE WHEN centre_rank IS NULL THEN NULL WHEN centre_rank % 2 = 0 THEN CASE cag WHEN '9' THEN 9 WHEN '8' THEN 8 WHEN '7' THEN 7 WHEN '6' THEN 6 WHEN '5' THEN 5 WHEN '4' THEN 4 WHEN '3' THEN 3 WHEN '2' THEN 2 WHEN '1' THEN 1 WHEN 'U' THEN 0 END - 1 ELSE CASE cag WHEN '9' THEN 9 WHEN '8' THEN 8 WHEN '7' THEN 7 WHEN '6' THEN 6 WHEN '5' THEN 5 WHEN '4' THEN 4 WHEN '3' THEN 3 WHEN '2' THEN 2 WHEN '1' THEN 1 WHEN 'U' THEN 0 END END AS m
  FROM lg WHERE (subject, centre_no) IN (SELECT (subject, centre_no) FROM lst)
)
SELECT entry_id, subject, centre_no, cag, centre_rank, block, m,
       CASE WHEN count(*) FILTER (WHERE m IS NULL) OVER w > 0 THEN NULL ELSE max(m) OVER w END AS final
FROM rows WINDOW w AS (PARTITION BY subject, centre_no, cag, block)
