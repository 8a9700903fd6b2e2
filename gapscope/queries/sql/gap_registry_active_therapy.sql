SELECT patient_id, gender, race, birth_date, age,
       true AS has_hf_diagnosis, is_receiving_gdmt, NOT is_receiving_gdmt AS has_care_gap
FROM (
    SELECT DISTINCT patient_id, patient_id IN (
        SELECT patient_id FROM stage_medications
        WHERE is_active AND days_since_start <= 365
          AND rxnorm_code IN ('866511', '854901', '200031', '29046', '214354', '18867')
    ) AS is_receiving_gdmt
    FROM stage_conditions
    WHERE is_active AND icd10_code_raw IN ('I50.0', 'I50.1', 'I50.9', 'I50.20', 'I50.30')
)
LEFT JOIN stage_patients USING (patient_id)
