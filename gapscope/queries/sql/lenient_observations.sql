SELECT patient AS patient_id,
       encounter AS encounter_id,
       code AS loinc_code,
       description AS observation_name,
       try_cast(number_text("value") AS DECIMAL(10, 2)) AS numeric_value,
       units,
       readable_day("date") AS observation_date
FROM observations
WHERE code IS NOT NULL
