SELECT DISTINCT measure_name, patient_id
FROM stage_conditions JOIN listed_diagnoses USING (icd10_code)
WHERE is_active
