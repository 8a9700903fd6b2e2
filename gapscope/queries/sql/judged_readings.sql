-- Every dated, numeric reading once per lab target on its test.
SELECT measure_name, lookback_days, patient_id, lab.target_name, o.loinc_code, lab.threshold,
       lab.direction, observation_date, observation_value_numeric AS reading,
       CASE WHEN lab.direction = 'less_than' THEN reading >= lab.threshold
            ELSE reading <= lab.threshold END AS is_breach
FROM (SELECT measure_name, lookback_days, unnest(lab_targets) AS lab FROM quality_measures)
JOIN stage_observations o ON o.loinc_code = lab.loinc_code
WHERE observation_value_numeric IS NOT NULL AND observation_date IS NOT NULL
