SELECT measure_name, patient_id, loinc_code,
       max(observation_date) FILTER (is_usable) AS last_result_date,
       CASE WHEN bool_or(is_recent) THEN 'unusable_result'
            WHEN bool_or(is_usable) THEN 'lapsed'
            ELSE 'no_result' END AS reason,
       NOT bool_or(has_gap) AS passes_as_no_gap
FROM (
    SELECT measure_name, r.patient_id, t.lab.loinc_code, has_gap, observation_date,
           observation_value_numeric IS NOT NULL AS is_usable,
           observation_date >= DATE '2024-06-30' - lookback_days AS is_recent
    FROM run_gap_analysis r
    JOIN (SELECT measure_name, lookback_days, unnest(lab_targets) AS lab FROM quality_measures) t
      ON measure_name = quality_measure
    LEFT JOIN stage_observations o ON o.patient_id = r.patient_id
     AND o.loinc_code = t.lab.loinc_code AND observation_date IS NOT NULL
)
GROUP BY measure_name, patient_id, loinc_code
HAVING count(*) FILTER (is_usable AND is_recent) = 0
