SELECT *
FROM stage_observations
WHERE patient_id IN (SELECT patient_id FROM stage_patients)
