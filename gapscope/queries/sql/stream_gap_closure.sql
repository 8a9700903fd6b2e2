SELECT measure_name, patient_id,
       last_start_date IS NOT NULL AS is_treated,
       last_start_date IS NULL AS has_therapy_gap,
       last_start_date
FROM diagnosed_patients LEFT JOIN treated_patients USING (measure_name, patient_id)
