WITH dlp AS (SELECT DISTINCT regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS c FROM dlp_centres)
SELECT candidate_id, regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no, entry_code, qualification_level, private_flag,
       CASE WHEN regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') IN (SELECT c FROM dlp) OR private_flag IS NULL OR private_flag = 0 THEN 'modelled'
            WHEN private_flag = 1 THEN 'private' ELSE 'dropped' END AS role
FROM exam_entries
