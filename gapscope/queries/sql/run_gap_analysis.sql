SELECT patient_id, gender, race, age, state, zip,
       last_start_date IS NOT NULL AS is_treated,
       last_start_date IS NULL OR last_breach_date IS NOT NULL AS has_gap,
       condition_name AS condition,
       measure_name AS quality_measure,
       CASE WHEN NOT has_gap THEN 'Receiving appropriate therapy'
            WHEN is_treated THEN 'Out-of-range lab value'
            WHEN last_breach_date IS NULL THEN 'Not on guideline-directed therapy'
            ELSE 'Missing medication + out-of-range lab value' END AS gap_reason
FROM diagnosed_patients
JOIN quality_measures USING (measure_name)
LEFT JOIN treated_patients USING (measure_name, patient_id)
LEFT JOIN lab_breaches USING (measure_name, patient_id)
LEFT JOIN stage_patients USING (patient_id)
