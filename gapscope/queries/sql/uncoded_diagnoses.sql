SELECT *,
       CASE WHEN EXISTS (FROM stage_conditions c JOIN listed_diagnoses USING (icd10_code)
                         WHERE c.patient_id = n.patient_id AND measure_name = 'HF_GDMT_GAP')
                 THEN 'resolved'
            WHEN EXISTS (FROM stage_conditions c
                         JOIN listed_diagnoses l ON left(l.icd10_code, 3) = left(c.icd10_code, 3)
                         WHERE c.patient_id = n.patient_id AND measure_name = 'HF_GDMT_GAP'
                           AND is_active AND length(c.icd10_code) >= 3)
                 THEN 'related_code'
            ELSE 'not_coded' END AS coding
FROM (
    SELECT patient_id,
           count(*) FILTER (has_qualifying_diagnosis) OVER (PARTITION BY patient_id) AS confirming_notes,
           count(*) FILTER (NOT has_qualifying_diagnosis) OVER (PARTITION BY patient_id) AS denying_notes,
           note_id, evidence_quote, has_care_gap
    FROM (
        FROM parse_abstractions WHERE status = 'ok'
        QUALIFY reply_id = max(reply_id) OVER (PARTITION BY note_id)
    )
    JOIN clinical_notes USING (note_id)
    WHERE confidence_score >= 0.6 AND patient_id IS NOT NULL
    QUALIFY note_id = max(note_id) FILTER (has_qualifying_diagnosis) OVER (PARTITION BY patient_id)
) n
WHERE patient_id NOT IN (SELECT patient_id FROM diagnosed_patients WHERE measure_name = 'HF_GDMT_GAP')
