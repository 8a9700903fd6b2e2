SELECT *,
       on_beta_blocker AND on_ace_arb AS on_full_gdmt,
       NOT on_beta_blocker AS missing_beta_blocker,
       NOT on_ace_arb AS missing_ace_arb,
       NOT on_beta_blocker OR NOT on_ace_arb AS has_care_gap,
       CASE WHEN on_beta_blocker AND on_ace_arb THEN 'On complete GDMT'
            WHEN on_beta_blocker THEN 'Missing ACE inhibitor or ARB'
            WHEN on_ace_arb THEN 'Missing beta-blocker'
            ELSE 'Missing both beta-blocker and ACE/ARB' END AS gap_reason
FROM (
    SELECT patient_id, birth_date, age, gender, race, ethnicity, state, zip,
           encounters_last_12m, last_encounter_date, total_cost,
           list_has_any(coalesce(codes, []), ['866511', '854901', '200031']) AS on_beta_blocker,
           list_has_any(coalesce(codes, []), ['29046', '214354', '18867', '49276']) AS on_ace_arb
    FROM patient_cohort
    LEFT JOIN (
        SELECT patient_id, list(DISTINCT rxnorm_code) AS codes
        FROM stage_medications WHERE days_since_start <= 365 GROUP BY patient_id
    ) USING (patient_id)
    WHERE has_qualifying_encounter
)
