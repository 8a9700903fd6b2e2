SELECT DISTINCT patient_id
FROM lenient_encounters
WHERE patient_id IS NOT NULL AND encounter_date >= DATE '2024-06-30' - 365
