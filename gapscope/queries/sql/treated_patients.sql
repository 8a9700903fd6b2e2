SELECT measure_name, patient_id, max(med_start_date) AS last_start_date
FROM stage_medications JOIN listed_drugs USING (rxnorm_code)
WHERE days_since_start <= lookback_days
GROUP BY ALL
