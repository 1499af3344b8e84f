WITH x AS (
  SELECT 'history' AS source, qualification_level AS level, grade AS value FROM results_history
  WHERE qualification_level IN ('A level', 'AS', 'GCSE')
    AND (CASE WHEN qualification_level = 'A level' THEN CASE grade WHEN 'A*' THEN 6 WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN qualification_level = 'AS' THEN CASE grade WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN qualification_level = 'GCSE' THEN CASE grade WHEN '9' THEN 9 WHEN '8' THEN 8 WHEN '7' THEN 7 WHEN '6' THEN 6 WHEN '5' THEN 5 WHEN '4' THEN 4 WHEN '3' THEN 3 WHEN '2' THEN 2 WHEN '1' THEN 1 WHEN 'U' THEN 0 END END) IS NULL AND NOT (qualification_level = 'A level' AND coalesce(grade = '*', FALSE))
  UNION ALL
  SELECT 'teacher', qualification_level, cag FROM centre_grades
  WHERE qualification_level IN ('A level', 'AS', 'GCSE') AND (CASE WHEN qualification_level = 'A level' THEN CASE cag WHEN 'A*' THEN 6 WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN qualification_level = 'AS' THEN CASE cag WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'U' THEN 0 END WHEN qualification_level = 'GCSE' THEN CASE cag WHEN '9' THEN 9 WHEN '8' THEN 8 WHEN '7' THEN 7 WHEN '6' THEN 6 WHEN '5' THEN 5 WHEN '4' THEN 4 WHEN '3' THEN 3 WHEN '2' THEN 2 WHEN '1' THEN 1 WHEN 'U' THEN 0 END END) IS NULL
)
SELECT source, level, value, count(*) AS n FROM x GROUP BY ALL
