SELECT coalesce(audit_id, '') AS audit_id,
       coalesce(patient_id, '') AS patient_id,
       coalesce(condition, '') AS condition,
       coalesce(measure_name, '') AS measure_name,
       coalesce(model_used, '') AS model_used,
       coalesce(abstracted_at, '') AS abstracted_at,
       coalesce(note_length_chars, 0) AS note_length_chars,
       has_qualifying_diagnosis AS has_qualifying_dx,
       has_care_gap,
       coalesce(gap_reason, '') AS gap_reason,
       confidence_score,
       coalesce(evidence_quote, '') AS evidence_quote,
       coalesce(array_to_string(active_medications_mentioned, ', '), '') AS active_medications,
       coalesce(abstractor_notes, '') AS abstractor_notes
FROM read_audit_log
