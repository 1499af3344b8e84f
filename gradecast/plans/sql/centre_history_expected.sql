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
matched AS (SELECT * FROM ph WHERE age = 18 AND n_gcses >= 3 AND mean_gcse_uk IS NOT NULL),
scores AS (
  SELECT candidate_id, arg_min(mean_gcse_uk, (-CAST(split_part(series, ' ', 2) AS INTEGER), entry_id)) AS prior_score
  FROM matched GROUP BY candidate_id
),
srt AS (SELECT prior_score AS x, row_number() OVER (ORDER BY prior_score) AS i, count(*) OVER () AS n FROM scores),
spec AS (
  SELECT k, n, n * k / 10.0 + 0.5 AS h FROM (SELECT DISTINCT n FROM srt) CROSS JOIN range(1, 10) t(k)
),
spec2 AS (SELECT k, n, h, floor(h) AS j, h - floor(h) AS f FROM spec),
inner_cuts AS (
  SELECT s.k AS cut_no,
         (1 - s.f) * (SELECT x FROM srt WHERE i = least(greatest(s.j, 1), s.n))
         + s.f * (SELECT x FROM srt WHERE i = least(greatest(s.j + 1, 1), s.n)) AS v
  FROM spec2 s
),
cuts AS (
  SELECT 0 AS cut_no, 0.0 AS cut
  UNION ALL SELECT cut_no, sign(v) * floor(abs(v) * 100.0 + 0.5) / 100.0 FROM inner_cuts
  UNION ALL SELECT 10, 101.0
),
mrows AS (
  SELECT subject, CASE WHEN mean_gcse_uk >= 0 AND mean_gcse_uk <= 101 THEN 10 - (SELECT count(*) FROM cuts WHERE cut_no BETWEEN 1 AND 9 AND cut <= mean_gcse_uk) END AS decile, CASE grade WHEN 'A*' THEN 6 WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END AS rp
  FROM ph WHERE age = 18 AND n_gcses >= 3 AND mean_gcse_uk IS NOT NULL
),
matrix AS (
  SELECT subject, decile, gs.grade, count(*) AS n, count(*) FILTER (WHERE rp >= gs.gp) / count(*) AS cum_share
  FROM mrows CROSS JOIN (VALUES ('A*', 6), ('A', 5), ('B', 4), ('C', 3), ('D', 2), ('E', 1), ('U', 0)) AS gs(grade, gp)
  WHERE decile IS NOT NULL
  GROUP BY subject, decile, gs.grade
),
hrows AS (SELECT subject, centre_no, CASE WHEN (age IS NOT NULL AND age <> 18) OR (n_gcses IS NOT NULL AND n_gcses < 3) THEN NULL ELSE mean_gcse_uk END AS ms FROM ph),
m6 AS (SELECT subject, decile, grade, cum_share FROM matrix),
xr AS (
  SELECT r.subject, r.centre_no, CASE WHEN r.ms >= 0 AND r.ms <= 101 THEN 10 - (SELECT count(*) FROM cuts WHERE cut_no BETWEEN 1 AND 9 AND cut <= r.ms) END AS decile FROM hrows r
),
exp AS (
  SELECT xr.subject, xr.centre_no, m6.grade, avg(m6.cum_share) AS p, count(*) AS n_with_cell
  FROM xr JOIN m6 ON xr.subject = m6.subject AND xr.decile = m6.decile
  GROUP BY ALL
),
cohorts AS (SELECT DISTINCT subject, centre_no FROM ph)
SELECT c.subject, c.centre_no, gs.grade, exp.p, coalesce(exp.n_with_cell, 0) AS n_with_cell
FROM cohorts c CROSS JOIN (VALUES ('A*', 6), ('A', 5), ('B', 4), ('C', 3), ('D', 2), ('E', 1), ('U', 0)) AS gs(grade, gp)
LEFT JOIN exp ON exp.subject = c.subject AND exp.centre_no = c.centre_no AND exp.grade = gs.grade
