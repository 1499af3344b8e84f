SELECT h.entry_id, 'spec' AS matched_on, s.subject, s.level, s.qual_type, s.reform_phase
FROM results_history h JOIN subject_codes s ON h.spec_code = s.spec_code
UNION ALL
SELECT h.entry_id, 'cert', s.subject, s.level, s.qual_type, s.reform_phase
FROM results_history h JOIN subject_codes s ON h.cert_code = s.cert_code
