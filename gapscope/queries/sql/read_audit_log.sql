SELECT line_no,
       as_text(j -> 'audit_id') AS audit_id,
       as_text(j -> 'patient_id') AS patient_id,
       as_text(j -> 'condition') AS condition,
       as_text(j -> 'measure_name') AS measure_name,
       as_text(j -> 'model_used') AS model_used,
       as_text(j -> 'abstracted_at') AS abstracted_at,
       readable_time(abstracted_at) AS abstracted_ts,
       CASE WHEN json_type(j, '$.note_length_chars') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(j -> 'note_length_chars' AS INTEGER) END AS note_length_chars,
       as_text(j -> 'error') AS error,
       as_flag(r -> 'has_qualifying_diagnosis') AS has_qualifying_diagnosis,
       as_texts(r -> 'qualifying_icd10_codes_found') AS qualifying_icd10_codes_found,
       as_texts(r -> 'active_medications_mentioned') AS active_medications_mentioned,
       as_texts(r -> 'medications_explicitly_discontinued') AS medications_explicitly_discontinued,
       as_labs(r -> 'lab_values_found') AS lab_values_found,
       as_flag(r -> 'has_care_gap') AS has_care_gap,
       as_text(r -> 'gap_reason') AS gap_reason,
       as_number(r -> 'confidence_score') AS confidence_score,
       as_text(r -> 'evidence_quote') AS evidence_quote,
       as_text(r -> 'abstractor_notes') AS abstractor_notes
FROM (
    SELECT line_no, stripped(line) AS body, strict_object(body) AS j,
           j -> 'abstraction_result' AS r
    FROM audit_lines
)
WHERE j IS NOT NULL
