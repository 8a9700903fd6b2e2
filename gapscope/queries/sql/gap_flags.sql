SELECT patient_id, is_treated, NOT is_treated AS has_gap
FROM (
    SELECT DISTINCT patient_id, patient_id IN (
        SELECT patient_id FROM stage_medications JOIN stage_patients USING (patient_id)
        WHERE days_since_start <= 365
          AND rxnorm_code IN ('866511', '854901', '200031', '29046', '214354', '18867')
    ) AS is_treated
    FROM stage_conditions
    WHERE is_active AND icd10_code IN ('I500', 'I501', 'I509', 'I5020', 'I5030')
)
