SELECT patient_id,
       count(*) AS total_encounters,
       min(encounter_date) AS first_encounter_date,
       max(encounter_date) AS last_encounter_date,
       CAST(DATE '2024-06-30' - max(encounter_date) AS INTEGER) AS days_since_last_encounter,
       count(*) FILTER (encounter_class = 'outpatient') AS outpatient_count,
       count(*) FILTER (encounter_class = 'inpatient') AS inpatient_count,
       count(*) FILTER (encounter_class = 'emergency') AS ed_count,
       count(*) FILTER (encounter_date >= DATE '2023-06-30') AS encounters_last_12m,
       encounters_last_12m >= 1 AS has_qualifying_encounter,
       CAST(sum(total_claim_cost) AS DECIMAL(28, 2)) AS total_cost
FROM stage_encounters
WHERE patient_id IN (SELECT patient_id FROM stage_patients)
GROUP BY patient_id
