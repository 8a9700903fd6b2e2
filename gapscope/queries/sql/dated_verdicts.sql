-- The verdicts under all measures on four days, each from the records dated by then.
SELECT as_of, measure_name AS quality_measure, patient_id, NOT treated OR in_breach AS has_gap,
       CASE WHEN treated AND in_breach THEN 'Out-of-range lab value'
            WHEN treated THEN 'Receiving appropriate therapy'
            WHEN in_breach THEN 'Missing medication + out-of-range lab value'
            ELSE 'Not on guideline-directed therapy' END AS gap_reason
FROM (
    SELECT *,
           EXISTS (FROM stage_medications m JOIN listed_drugs l USING (rxnorm_code)
                   WHERE m.patient_id = d.patient_id AND l.measure_name = d.measure_name
                     AND med_start_date BETWEEN as_of - lookback_days AND as_of) AS treated,
           EXISTS (FROM judged_readings r
                   WHERE r.patient_id = d.patient_id AND r.measure_name = d.measure_name
                     AND is_breach
                     AND observation_date BETWEEN as_of - lookback_days AND as_of) AS in_breach
    FROM (
        SELECT DISTINCT as_of, measure_name, patient_id
        FROM (
            SELECT *, unnest([
                DATE '2023-06-30', DATE '2023-12-31', DATE '2024-03-31', DATE '2024-06-30'
            ]) AS as_of
            FROM stage_conditions JOIN listed_diagnoses USING (icd10_code)
        )
        WHERE coalesce(condition_start_date <= as_of, true)
          AND coalesce(condition_end_date > as_of, true)
    ) d
)
