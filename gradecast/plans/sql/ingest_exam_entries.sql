SELECT candidate_id, regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no, entry_code, qualification_level AS level, private_flag, centre_type,
       age, n_gcses, mean_gcse_uk, mean_gcse_england, CASE WHEN ks2_score = 999.999 THEN NULL ELSE ks2_score END AS ks2_score,
       country
FROM exam_entries
