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
), g AS (
  SELECT entry_id, candidate_id, regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no, cert_code, spec_code, cag, centre_rank
  FROM centre_grades WHERE qualification_level = 'A level'
),
e AS (
  SELECT candidate_id, regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no, entry_code, qualification_level, private_flag, centre_type, age,
         n_gcses, mean_gcse_uk, mean_gcse_england, CASE WHEN ks2_score = 999.999 THEN NULL ELSE ks2_score END AS ks2_score,
         country
  FROM exam_entries
),
t1 AS (SELECT g.*, 1 AS link_tier, e.* EXCLUDE (candidate_id, centre_no) FROM g JOIN e
       ON g.candidate_id = e.candidate_id AND g.centre_no = e.centre_no AND e.entry_code = g.cert_code),
t2 AS (SELECT g.*, 2 AS link_tier, e.* EXCLUDE (candidate_id, centre_no) FROM g JOIN e
       ON g.candidate_id = e.candidate_id AND g.centre_no = e.centre_no AND e.entry_code = g.spec_code
       WHERE g.entry_id NOT IN (SELECT entry_id FROM t1)),
link AS (
  SELECT * FROM t1 UNION ALL SELECT * FROM t2
  UNION ALL
  SELECT g.*, NULL AS link_tier, NULL AS entry_code, NULL AS qualification_level, NULL AS private_flag, NULL AS centre_type,
         NULL AS age, NULL AS n_gcses, NULL AS mean_gcse_uk, NULL AS mean_gcse_england, NULL AS ks2_score, NULL AS country
  FROM g WHERE entry_id NOT IN (SELECT entry_id FROM t1) AND entry_id NOT IN (SELECT entry_id FROM t2)
),
cur AS (
  SELECT link.*, CASE cag WHEN 'A*' THEN 6 WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END AS gp, 'spec' AS matched_on, sc.subject FROM link JOIN sc ON link.spec_code = sc.spec_code
  WHERE cag IN ('A*','A','B','C','D','E','U')
  UNION ALL
  SELECT link.*, CASE cag WHEN 'A*' THEN 6 WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END AS gp, 'cert' AS matched_on, sc.subject FROM link JOIN sc ON link.cert_code = sc.cert_code
  WHERE cag IN ('A*','A','B','C','D','E','U')
),
curh AS (SELECT * FROM cur WHERE subject IN (SELECT subject FROM ph) AND subject <> 'Combined Science'),
sizes AS (SELECT subject, count(*) AS n_entries, count(*) >= 100 AS kept FROM curh GROUP BY subject),
modelled AS (
  SELECT * FROM curh
  WHERE subject IN (SELECT subject FROM sizes WHERE kept)
    AND NOT (coalesce(private_flag = 1, FALSE) AND centre_no NOT IN (SELECT c FROM dlp))
    AND (private_flag IS NULL OR private_flag = 0 OR centre_no IN (SELECT c FROM dlp))
),
cc AS (SELECT subject, centre_no, count(*) AS n_current FROM modelled GROUP BY ALL),
hh AS (SELECT subject, centre_no, count(*) AS n_hist FROM ph GROUP BY ALL),
w AS (
  SELECT cc.subject, cc.centre_no, cc.n_current, coalesce(hh.n_hist, 0) AS n_history,
         CASE WHEN coalesce(hh.n_hist, 0) = 0 THEN 0.0 ELSE 1.0 / (0.5 / cc.n_current + 0.5 / hh.n_hist) END AS h
  FROM cc LEFT JOIN hh USING (subject, centre_no)
)
SELECT *, CASE WHEN h <= 5 THEN 1.0 WHEN h < 15 THEN (15 - h) / 10.0 ELSE 0.0 END AS w FROM w
