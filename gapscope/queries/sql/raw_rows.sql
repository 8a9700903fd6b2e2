-- Every raw row, with what identifies it and what staging does with it.
SELECT 'patients' AS table_name, id AS patient_id, NULL AS encounter_id, birthdate AS record_date,
       NULL AS code,
       [if(id IS NULL, 'id', NULL), if(birthdate IS NULL, 'birthdate', NULL),
        if(gender IS NULL, 'gender', NULL)] AS null_columns,
       id IS NULL AS is_dropped,
       is_sound_date(birthdate) AS is_sound
FROM patients
UNION ALL
SELECT 'encounters', patient, id, start, code,
       [if(id IS NULL, 'id', NULL), if(patient IS NULL, 'patient', NULL)],
       id IS NULL OR patient IS NULL,
       is_sound_date(start) AND is_sound_date(stop)
FROM encounters
UNION ALL
SELECT table_name, patient, encounter, start, code,
       [if(patient IS NULL, 'patient', NULL), if(code IS NULL, 'code', NULL)],
       patient IS NULL OR code IS NULL,
       is_sound_date(start) AND is_sound_date(stop)
FROM (
    SELECT 'conditions' AS table_name, patient, encounter, start, stop, code FROM conditions
    UNION ALL SELECT 'medications', patient, encounter, start, stop, code FROM medications
    UNION ALL SELECT 'observations', patient, encounter, "date", NULL, code FROM observations
)
