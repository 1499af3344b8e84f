WITH x AS (
  SELECT qualification_level AS level, regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no,
         coalesce(CASE qualification_level
           WHEN 'A level' THEN age = 18 AND n_gcses >= 3 AND mean_gcse_uk IS NOT NULL
           WHEN 'AS' THEN age = 17 AND n_gcses >= 3 AND mean_gcse_uk IS NOT NULL
           WHEN 'GCSE' THEN age = 16 AND ks2_score IS NOT NULL AND ks2_score <> 999.999 END, FALSE) AS m
  FROM exam_entries WHERE qualification_level IN ('A level', 'AS', 'GCSE')
)
SELECT level, centre_no, count(*) AS n_entries, count(*) FILTER (WHERE m) AS n_matched,
       count(*) FILTER (WHERE m) / count(*) AS match_rate
FROM x GROUP BY ALL
