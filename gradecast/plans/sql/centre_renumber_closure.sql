WITH RECURSIVE step AS (
  SELECT regexp_replace(old_centre_no, '(^|[^0-9])0+', '', 'g') AS o, min(regexp_replace(new_centre_no, '(^|[^0-9])0+', '', 'g')) AS n FROM centre_renumbers GROUP BY 1
),
walk(start, cur, hops, path) AS (
  SELECT o, n, 1, [o] FROM step
  UNION ALL
  SELECT w.start, s.n, w.hops + 1, list_append(w.path, w.cur)
  FROM walk w JOIN step s ON w.cur = s.o
  WHERE NOT list_contains(w.path, w.cur) AND w.hops < 1000
),
ends AS (
  SELECT start, arg_max(cur, hops) AS cur, max(hops) AS hops FROM walk GROUP BY start
)
SELECT start AS old_centre_no,
       CASE WHEN cur IN (SELECT o FROM step) THEN NULL ELSE cur END AS final_centre_no,
       CASE WHEN cur IN (SELECT o FROM step) THEN NULL ELSE hops END AS hops
FROM ends
