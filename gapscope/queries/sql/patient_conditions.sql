SELECT patient_id, encounter_id, icd10_code, icd10_code_raw, condition_description,
       condition_start_date, condition_end_date, is_active,
       CAST(DATE '2024-06-30' - condition_start_date AS INTEGER) AS days_since_diagnosis,
       count(*) OVER (PARTITION BY patient_id) AS total_conditions_count
FROM stage_conditions
WHERE patient_id IN (SELECT patient_id FROM stage_patients)
QUALIFY row_number() OVER (
    PARTITION BY patient_id, icd10_code
    ORDER BY condition_start_date DESC NULLS FIRST, is_active DESC,
             condition_end_date, encounter_id, icd10_code_raw, condition_description
) = 1
