WITH rh AS (
  SELECT entry_id, candidate_id, regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no, spec_code, cert_code,
         qualification_level AS level,
         CASE WHEN qualification_level = 'A level' AND grade = '*' THEN 'A*' ELSE grade END AS grade,
         series, private_flag, partial_absence, age, n_gcses, mean_gcse_uk,
         CASE WHEN ks2_score = 999.999 THEN NULL ELSE ks2_score END AS ks2_score
  FROM results_history
)
SELECT * EXCLUDE (level, grade, series, private_flag, partial_absence, age, n_gcses, mean_gcse_uk, ks2_score), level, grade, series, private_flag, partial_absence, age, n_gcses, mean_gcse_uk, ks2_score FROM rh
