SELECT selection, patient_id, condition, has_care_gap, confidence_score, evidence_quote,
       abstracted_at
FROM (
    SELECT 'confident_gaps' AS selection, * FROM read_audit_log
    WHERE condition = 'heart_failure' AND confidence_score >= 0.6 AND has_care_gap
      AND CAST(abstracted_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
    UNION ALL
    SELECT 'cleared_in_autumn', * FROM read_audit_log
    WHERE NOT has_care_gap
      AND CAST(abstracted_ts AS DATE) BETWEEN DATE '2023-09-01' AND DATE '2023-11-30'
)
