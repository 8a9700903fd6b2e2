SELECT measure_name, patient_id, count(DISTINCT encounter_id) AS recent_visits
FROM quality_measures JOIN stage_encounters ON encounter_date >= DATE '2024-06-30' - lookback_days
WHERE encounter_required
GROUP BY measure_name, patient_id, min_encounters
HAVING recent_visits >= coalesce(min_encounters, 1)
