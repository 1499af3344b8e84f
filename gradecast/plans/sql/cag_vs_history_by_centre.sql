WITH rh AS (
  SELECT entry_id, candidate_id, regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no, spec_code, cert_code,
         qualification_level AS level,
         CASE WHEN qualification_level = 'A level' AND grade = '*' THEN 'A*' ELSE grade END AS grade,
         series, private_flag, partial_absence, age, n_gcses, mean_gcse_uk,
         CASE WHEN ks2_score = 999.999 THEN NULL ELSE ks2_score END AS ks2_score
  FROM results_history
),
ren AS (SELECT DISTINCT regexp_replace(old_centre_no, '(^|[^0-9])0+', '', 'g') AS o, regexp_replace(new_centre_no, '(^|[^0-9])0+', '', 'g') AS n FROM centre_renumbers),
rm AS (SELECT rh.* REPLACE (coalesce(ren.n, rh.centre_no) AS centre_no) FROM rh LEFT JOIN ren ON rh.centre_no = ren.o),
sc AS (SELECT * FROM subject_codes WHERE level = 'A level'),
mapped AS (
  SELECT rm.*, 'spec' AS matched_on, sc.subject, sc.qual_type, sc.reform_phase FROM rm JOIN sc ON rm.spec_code = sc.spec_code
  UNION ALL
  SELECT rm.*, 'cert' AS matched_on, sc.subject, sc.qual_type, sc.reform_phase FROM rm JOIN sc ON rm.cert_code = sc.cert_code
),
dlp AS (SELECT DISTINCT regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS c FROM dlp_centres),
ph AS (
  SELECT * FROM mapped
  WHERE grade IN ('A*','A','B','C','D','E','U')
    AND series IN ('June 2017', 'June 2018', 'June 2019')
    AND partial_absence = 0
    AND subject <> 'Combined Science'
    AND (private_flag = 0 OR centre_no IN (SELECT c FROM dlp))
    AND reform_phase IN ('Phase 1 reformed A level', 'Phase 2 reformed A level', 'Phase 3 reformed A level',
                         'Phase 4 reformed A level', 'Pre-reform A level')
),
chist AS (
  SELECT subject, centre_no, gs.grade, count(*) AS n_hist, count(ms) AS n_matched, count(ms) / count(*) AS match_rate,
         count(*) FILTER (WHERE rp >= gs.gp) / count(*) AS cum_share
  FROM (SELECT subject, centre_no, CASE WHEN (age IS NOT NULL AND age <> 18) OR (n_gcses IS NOT NULL AND n_gcses < 3) THEN NULL ELSE mean_gcse_uk END AS ms, CASE grade WHEN 'A*' THEN 6 WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END AS rp FROM ph) CROSS JOIN (VALUES ('A*', 6), ('A', 5), ('B', 4), ('C', 3), ('D', 2), ('E', 1), ('U', 0)) AS gs(grade, gp)
  GROUP BY subject, centre_no, gs.grade
), ro AS (
  SELECT entry_id, qualification_level, regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no, spec_code, cag,
         CASE WHEN qualification_level = 'A level' THEN CASE cag WHEN 'A*' THEN 6 WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN qualification_level = 'AS' THEN CASE cag WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN qualification_level = 'GCSE' THEN CASE cag WHEN '9' THEN 9 WHEN '8' THEN 8 WHEN '7' THEN 7 WHEN '6' THEN 6 WHEN '5' THEN 5 WHEN '4' THEN 4 WHEN '3' THEN 3 WHEN '2' THEN 2 WHEN '1' THEN 1 WHEN 'U' THEN 0 END END AS points, centre_rank
  FROM centre_grades WHERE spec_code IS NOT NULL AND (CASE WHEN qualification_level = 'A level' THEN CASE cag WHEN 'A*' THEN 6 WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN qualification_level = 'AS' THEN CASE cag WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN qualification_level = 'GCSE' THEN CASE cag WHEN '9' THEN 9 WHEN '8' THEN 8 WHEN '7' THEN 7 WHEN '6' THEN 6 WHEN '5' THEN 5 WHEN '4' THEN 4 WHEN '3' THEN 3 WHEN '2' THEN 2 WHEN '1' THEN 1 WHEN 'U' THEN 0 END END) IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY qualification_level, centre_no, spec_code
                               ORDER BY points DESC, centre_rank ASC NULLS LAST, entry_id) AS cohort_rank,
         count(*) OVER (PARTITION BY qualification_level, centre_no, spec_code) AS cohort_size
  FROM ro
),
r AS (
  SELECT s.subject, ranked.centre_no, ranked.points
  FROM ranked JOIN (SELECT DISTINCT spec_code, subject FROM subject_codes WHERE level = 'A level') s ON ranked.spec_code = s.spec_code
  WHERE qualification_level = 'A level'
),
cur AS (
  SELECT subject, centre_no, gs.grade, count(*) AS n_current, count(*) FILTER (WHERE points >= gs.gp) / count(*) AS cag_share
  FROM r CROSS JOIN (VALUES ('A*', 6), ('A', 5), ('B', 4), ('C', 3), ('D', 2), ('E', 1), ('U', 0)) AS gs(grade, gp) GROUP BY ALL
)
SELECT cur.*, ch.n_hist, ch.cum_share AS hist_share, cur.cag_share - ch.cum_share AS diff
FROM cur LEFT JOIN chist ch USING (subject, centre_no, grade)
