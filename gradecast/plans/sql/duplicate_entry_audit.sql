WITH x AS (SELECT *, regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS nc FROM exam_entries)
SELECT candidate_id, nc AS centre_no, entry_code, count(*) AS n_rows,
       count(DISTINCT (candidate_id, centre_no, entry_code, subject_group, qualification_level, qual_type, reform_phase,
                       private_flag, centre_type, age, n_gcses, mean_gcse_uk, mean_gcse_england, ks2_score, country)) AS n_distinct
FROM x GROUP BY candidate_id, nc, entry_code HAVING count(*) > 1
