SELECT measure_name, patient_id, max(observation_date) AS last_breach_date
FROM judged_readings JOIN diagnosed_patients USING (measure_name, patient_id)
WHERE is_breach AND observation_date >= DATE '2024-06-30' - lookback_days
GROUP BY ALL
