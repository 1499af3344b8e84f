SELECT qualification_level, CAST(timezone('UTC', submitted_at) AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT candidate_id) AS n_candidates
FROM centre_grades GROUP BY ALL
