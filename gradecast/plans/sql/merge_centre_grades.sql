WITH g AS (SELECT * REPLACE (regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no) FROM centre_grades),
agg AS (
  SELECT candidate_id, centre_no, cert_code, spec_code, qualification_level,
         arg_max({'entry_id': entry_id, 'cag': cag, 'centre_rank': centre_rank, 'submitted_at': submitted_at},
                 (submitted_at, entry_id)) AS r,
         count(*) AS n_submissions
  FROM g GROUP BY candidate_id, centre_no, cert_code, spec_code, qualification_level
)
SELECT r.entry_id AS entry_id, candidate_id, centre_no, cert_code, spec_code, qualification_level, r.cag AS cag,
       r.centre_rank AS centre_rank, r.submitted_at AS submitted_at, n_submissions
FROM agg
