SELECT level, subject, max(total_matched) AS total_matched, coalesce(max(total_matched) >= 500, FALSE) AS calibrated
FROM grade_targets WHERE level IN ('A-level', 'AS', 'GCSE') GROUP BY ALL
