WITH g AS (SELECT * REPLACE (regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no) FROM centre_grades),
latest AS (
  SELECT arg_max({'cag': cag}, (submitted_at, entry_id)).cag AS cag, candidate_id, centre_no, cert_code, spec_code,
         qualification_level
  FROM g GROUP BY candidate_id, centre_no, cert_code, spec_code, qualification_level
)
SELECT qualification_level, centre_no, spec_code, cag, count(*) AS n FROM latest
WHERE spec_code IS NOT NULL AND (CASE WHEN qualification_level = 'A level' THEN CASE cag WHEN 'A*' THEN 6 WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN qualification_level = 'AS' THEN CASE cag WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN qualification_level = 'GCSE' THEN CASE cag WHEN '9' THEN 9 WHEN '8' THEN 8 WHEN '7' THEN 7 WHEN '6' THEN 6 WHEN '5' THEN 5 WHEN '4' THEN 4 WHEN '3' THEN 3 WHEN '2' THEN 2 WHEN '1' THEN 1 WHEN 'U' THEN 0 END END) IS NOT NULL
GROUP BY ALL
