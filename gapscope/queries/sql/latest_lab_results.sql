SELECT measure_name, patient_id, target_name,
       observation_date AS last_date, reading AS last_value, is_breach
FROM judged_readings JOIN diagnosed_patients USING (measure_name, patient_id)
WHERE observation_date >= DATE '2024-06-30' - lookback_days
QUALIFY row_number() OVER (
    PARTITION BY measure_name, patient_id, target_name
    ORDER BY observation_date DESC, CASE WHEN direction = 'less_than' THEN -reading ELSE reading END
) = 1
