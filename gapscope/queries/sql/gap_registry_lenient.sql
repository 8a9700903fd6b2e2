SELECT *,
       NOT on_beta_blocker OR NOT on_ace_arb AS has_care_gap,
       CASE WHEN on_beta_blocker AND on_ace_arb THEN 'Receiving full GDMT'
            WHEN on_beta_blocker THEN 'Missing ACE inhibitor or ARB therapy'
            WHEN on_ace_arb THEN 'Missing beta-blocker therapy'
            ELSE 'Missing both beta-blocker and ACE/ARB' END AS gap_reason,
       'HF_GDMT_GAP' AS quality_measure,
       'heart_failure' AS condition
FROM (
    SELECT d.patient_id, full_name, gender, race, ethnicity, age, state, zip,
           list_has_any(coalesce(codes, []), ['866511', '854901', '200031']) AS on_beta_blocker,
           list_has_any(coalesce(codes, []), ['29046', '214354', '18867', '49276']) AS on_ace_arb,
           EXISTS (FROM recently_seen s WHERE s.patient_id = d.patient_id)
               AS has_qualifying_encounter
    FROM (
        SELECT DISTINCT patient_id FROM lenient_conditions
        WHERE is_active AND icd10_code IN ('I500', 'I501', 'I509', 'I5020', 'I5030')
    ) d
    LEFT JOIN lenient_patients USING (patient_id)
    LEFT JOIN (
        SELECT patient_id, list(DISTINCT rxnorm_code) AS codes
        FROM lenient_medications WHERE days_since_start <= 365 GROUP BY patient_id
    ) USING (patient_id)
)
