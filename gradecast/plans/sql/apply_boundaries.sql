WITH sm AS (
  SELECT s.subject, 10.0 * e.mean_gcse_england AS mark
  FROM exam_entries e JOIN (SELECT DISTINCT entry_code, subject FROM subject_codes WHERE level = 'A level') s ON e.entry_code = s.entry_code
  WHERE e.country = 'England' AND e.age = 18 AND e.mean_gcse_england IS NOT NULL
),
nrs AS (
  SELECT subject, row_number() OVER (PARTITION BY subject ORDER BY mark DESC) AS rank, mark, count(*) OVER (PARTITION BY subject) AS n
  FROM sm
),
ts AS (
  SELECT subject, grade, CASE WHEN coalesce(total_matched, 0) = 0 THEN NULL ELSE cumulative_count / total_matched END AS share
  FROM grade_targets WHERE level = 'A-level' AND grade IN ('A*', 'A', 'B', 'C', 'D', 'E')
),
nn AS (SELECT subject, count(*) AS n FROM sm GROUP BY subject),
best AS (
  SELECT ts.subject, ts.grade, arg_min(nrs.mark, (abs(nrs.rank / nrs.n - ts.share), nrs.rank)) AS m
  FROM ts JOIN nrs ON ts.subject = nrs.subject GROUP BY ALL
),
bnd AS (
  SELECT ts.subject, ts.grade, nn.n, ts.share,
         CASE WHEN ts.share IS NULL THEN NULL WHEN ts.share = 0 THEN 1001.0
              ELSE sign(best.m) * floor(abs(best.m) * 1e10 + 0.5) / 1e10 END AS boundary
  FROM ts JOIN nn ON ts.subject = nn.subject LEFT JOIN best ON best.subject = ts.subject AND best.grade = ts.grade
),
bw AS (SELECT subject, count(boundary) AS k FROM bnd GROUP BY subject)
SELECT nrs.subject, nrs.rank, nrs.mark,
       CASE WHEN coalesce(bw.k, 0) = 6 THEN (SELECT count(*) FROM bnd WHERE bnd.subject = nrs.subject AND bnd.boundary <= nrs.mark) END AS points,
       CASE CASE WHEN coalesce(bw.k, 0) = 6 THEN (SELECT count(*) FROM bnd WHERE bnd.subject = nrs.subject AND bnd.boundary <= nrs.mark) END WHEN 6 THEN 'A*' WHEN 5 THEN 'A' WHEN 4 THEN 'B' WHEN 3 THEN 'C' WHEN 2 THEN 'D' WHEN 1 THEN 'E' WHEN 0 THEN 'U' END AS grade
FROM nrs LEFT JOIN bw ON bw.subject = nrs.subject
