SELECT regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no, count(*) AS n_rows,
       count(*) FILTER (WHERE submitted_at >= TIMESTAMPTZ '2020-06-12 00:00:00+00') AS n_late,
       min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM centre_grades GROUP BY 1
