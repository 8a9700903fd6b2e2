SELECT p.*, total_encounters, last_encounter_date, encounters_last_12m, has_qualifying_encounter,
       total_cost, true AS has_hf_diagnosis
FROM stage_patients p
LEFT JOIN encounter_summary e ON e.patient_id = p.patient_id
WHERE p.patient_id IN (
    SELECT patient_id FROM patient_conditions
    WHERE is_active AND icd10_code IN ('I500', 'I501', 'I509', 'I5020', 'I5030')
)
