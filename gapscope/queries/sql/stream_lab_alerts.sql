SELECT DISTINCT measure_name, patient_id, target_name, observation_date, loinc_code, threshold
FROM judged_readings JOIN diagnosed_patients USING (measure_name, patient_id)
WHERE is_breach
