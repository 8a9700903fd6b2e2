SELECT measure_name, patient_id,
       last_start_date IS NOT NULL AS is_treated,
       coalesce(in_breach, false) AS last_lab_breach,
       NOT is_treated OR last_lab_breach AS has_gap
FROM diagnosed_patients
JOIN quality_measures USING (measure_name)
LEFT JOIN encounter_eligible USING (measure_name, patient_id)
LEFT JOIN treated_patients USING (measure_name, patient_id)
LEFT JOIN (
    SELECT measure_name, patient_id, bool_or(is_breach) AS in_breach
    FROM latest_lab_results GROUP BY ALL
) USING (measure_name, patient_id)
WHERE encounter_required IS NOT TRUE OR recent_visits IS NOT NULL
