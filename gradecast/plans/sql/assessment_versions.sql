WITH s AS (SELECT * REPLACE (regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no) FROM centre_grades),
k AS (
  SELECT * FROM s
  QUALIFY row_number() OVER (PARTITION BY candidate_id, centre_no, cert_code, spec_code, qualification_level, submitted_at ORDER BY entry_id DESC) = 1
)
SELECT entry_id, candidate_id, centre_no, cert_code, spec_code, qualification_level, cag, centre_rank,
       row_number() OVER own AS version, submitted_at AS valid_from, lead(submitted_at) OVER own AS valid_to
FROM k
WINDOW own AS (PARTITION BY candidate_id, centre_no, cert_code, spec_code, qualification_level ORDER BY submitted_at)
