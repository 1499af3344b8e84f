WITH h AS (SELECT regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS c, count(*) AS n_rows FROM results_history GROUP BY 1),
ren AS (SELECT DISTINCT regexp_replace(old_centre_no, '(^|[^0-9])0+', '', 'g') AS o, regexp_replace(new_centre_no, '(^|[^0-9])0+', '', 'g') AS n FROM centre_renumbers)
SELECT h.c AS centre_no, coalesce(ren.n, h.c) AS mapped_centre_no, ren.o IS NOT NULL AS renumbered, h.n_rows
FROM h LEFT JOIN ren ON h.c = ren.o
