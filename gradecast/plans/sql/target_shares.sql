SELECT level, subject, grade, total_matched, cumulative_count,
       CASE WHEN coalesce(total_matched, 0) = 0 THEN NULL ELSE cumulative_count / total_matched END AS share
FROM grade_targets WHERE level IN ('A-level', 'AS', 'GCSE')
