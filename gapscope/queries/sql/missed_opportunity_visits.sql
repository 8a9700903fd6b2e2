SELECT v.measure_name, v.patient_id, visit_date, visits,
       max(med_start_date) FILTER (med_start_date < visit_date) AS previous_start,
       min(med_start_date) FILTER (med_start_date > visit_date) AS next_start
FROM (
    SELECT measure_name, e.patient_id, encounter_date AS visit_date,
           count(DISTINCT e.encounter_id) AS visits
    FROM stage_encounters e
    JOIN stage_conditions c ON c.patient_id = e.patient_id
    JOIN listed_diagnoses USING (icd10_code)
    WHERE encounter_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
      AND coalesce(condition_start_date <= encounter_date, true)
      AND coalesce(condition_end_date > encounter_date, true)
      AND measure_name IN (SELECT measure_name FROM listed_drugs)
    GROUP BY ALL
) v
LEFT JOIN (FROM stage_medications JOIN listed_drugs USING (rxnorm_code)) m
       ON m.measure_name = v.measure_name AND m.patient_id = v.patient_id
GROUP BY ALL
HAVING count(*) FILTER (visit_date - med_start_date BETWEEN 0 AND lookback_days) = 0
