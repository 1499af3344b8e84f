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
)
SELECT subject, series, gs.grade, count(*) AS n, count(*) FILTER (WHERE CASE ph.grade WHEN 'A*' THEN 6 WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END >= gs.gp) / count(*) AS cum_share
FROM ph CROSS JOIN (VALUES ('A*', 6), ('A', 5), ('B', 4), ('C', 3), ('D', 2), ('E', 1), ('U', 0)) AS gs(grade, gp) GROUP BY ALL
