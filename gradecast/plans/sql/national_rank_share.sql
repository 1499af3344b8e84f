WITH sm AS (
  SELECT s.subject, 10.0 * e.mean_gcse_england AS mark
  FROM exam_entries e JOIN (SELECT DISTINCT entry_code, subject FROM subject_codes WHERE level = 'A level') s ON e.entry_code = s.entry_code
  WHERE e.country = 'England' AND e.age = 18 AND e.mean_gcse_england IS NOT NULL
),
nrs AS (
  SELECT subject, row_number() OVER (PARTITION BY subject ORDER BY mark DESC) AS rank, mark, count(*) OVER (PARTITION BY subject) AS n
  FROM sm
)
SELECT subject, rank, mark, n, rank / n AS rank_share FROM nrs
