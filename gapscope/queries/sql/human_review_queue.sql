SELECT measure_name, patient_id,
       CASE WHEN has_care_gap IS NULL THEN 'no_verdict'
            WHEN confidence_score < 0.6 THEN 'low_confidence'
            WHEN has_care_gap <> rule_has_gap THEN 'disagrees' END AS review_reason,
       line_no, audit_id, has_care_gap, rule_has_gap, confidence_score, evidence_quote
FROM latest_abstractions
WHERE review_reason IS NOT NULL
