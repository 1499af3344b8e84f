WITH raw AS (
  SELECT centre_no AS t FROM results_history UNION ALL SELECT centre_no FROM exam_entries
  UNION ALL SELECT centre_no FROM centre_grades UNION ALL SELECT centre_no FROM large_cohorts
  UNION ALL SELECT centre_no FROM dlp_centres UNION ALL SELECT old_centre_no FROM centre_renumbers
  UNION ALL SELECT new_centre_no FROM centre_renumbers
)
SELECT t AS raw_centre_no, regexp_replace(t, '(^|[^0-9])0+', '', 'g') AS centre_no, count(*) AS n_rows FROM raw WHERE t IS NOT NULL GROUP BY t
