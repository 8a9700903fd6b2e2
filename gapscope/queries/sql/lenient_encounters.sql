SELECT id AS encounter_id,
       patient AS patient_id,
       encounterclass AS encounter_class,
       readable_day(start) AS encounter_date,
       description
FROM encounters
WHERE id IS NOT NULL
