-- Each patient's latest audit entry per measure, beside the rule-based verdict.
SELECT e.*, r.has_gap AS rule_has_gap
FROM read_audit_log e
LEFT JOIN run_gap_analysis r ON r.patient_id = e.patient_id AND r.quality_measure = e.measure_name
WHERE e.patient_id IS NOT NULL AND e.measure_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY e.measure_name, e.patient_id ORDER BY abstracted_ts DESC NULLS LAST, line_no DESC
) = 1
