-- The all-classes registry on twelve month ends and on the two days before the last.
WITH days AS (
    SELECT last_day(DATE '2023-07-01' + to_months(CAST(n AS INTEGER))) AS as_of_date
    FROM range(12) AS months(n)
    UNION ALL
    SELECT unnest([DATE '2024-06-28', DATE '2024-06-29'])
), latest AS (
    SELECT as_of_date, patient_id, coalesce(condition_end_date > as_of_date, true) AS is_open
    FROM stage_conditions JOIN days ON coalesce(condition_start_date <= as_of_date, true)
    WHERE icd10_code IN ('I500', 'I501', 'I509', 'I5020', 'I5030')
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, patient_id, icd10_code
        ORDER BY condition_start_date DESC NULLS FIRST, is_open DESC
    ) = 1
), members AS (
    SELECT DISTINCT as_of_date, patient_id
    FROM latest JOIN stage_patients USING (patient_id) JOIN stage_encounters USING (patient_id)
    WHERE is_open AND encounter_date BETWEEN as_of_date - INTERVAL 1 YEAR AND as_of_date
), therapy AS (
    SELECT as_of_date, m.patient_id,
           count(*) FILTER (rxnorm_code IN ('866511', '854901', '200031')) > 0 AS beta_blocker,
           count(*) FILTER (rxnorm_code IN ('29046', '214354', '18867', '49276')) > 0 AS ace_arb
    FROM members m
    LEFT JOIN stage_medications s
           ON s.patient_id = m.patient_id AND med_start_date BETWEEN as_of_date - 365 AND as_of_date
    GROUP BY ALL
)
SELECT as_of_date, patient_id, NOT (beta_blocker AND ace_arb) AS has_care_gap,
       CASE WHEN beta_blocker AND ace_arb THEN 'On complete GDMT'
            WHEN beta_blocker THEN 'Missing ACE inhibitor or ARB'
            WHEN ace_arb THEN 'Missing beta-blocker'
            ELSE 'Missing both beta-blocker and ACE/ARB' END AS gap_reason
FROM therapy
