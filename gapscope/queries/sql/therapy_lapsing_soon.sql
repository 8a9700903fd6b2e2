SELECT measure_name, patient_id, last_start_date,
       last_start_date + lookback_days + 1 AS lapse_date,
       CAST(lapse_date - DATE '2024-06-30' AS INTEGER) AS days_left
FROM diagnosed_patients
JOIN treated_patients USING (measure_name, patient_id)
JOIN quality_measures USING (measure_name)
WHERE days_left <= 90
