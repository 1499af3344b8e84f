WITH g AS (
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
)
SELECT * EXCLUDE (qualification_level) FROM link
