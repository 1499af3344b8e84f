SELECT regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no, min(centre_type) AS centre_type, count(DISTINCT centre_type) AS n_types
FROM exam_entries GROUP BY 1
