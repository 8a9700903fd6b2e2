SELECT table_name, coalesce(person_id, patient) AS person_id,
       count(DISTINCT patient) AS charts,
       count(*) AS raw_rows,
       count(*) FILTER (person_id <> patient) AS moved_rows,
       count(DISTINCT other_cells) AS kept_rows,
       count(*) - count(DISTINCT other_cells) AS repeated_rows
FROM (
    SELECT 'conditions' AS table_name, patient,
           list_value(*COLUMNS(* EXCLUDE patient)) AS other_cells FROM conditions
    UNION ALL SELECT 'medications', patient, list_value(*COLUMNS(* EXCLUDE patient)) FROM medications
    UNION ALL SELECT 'encounters', patient, list_value(*COLUMNS(* EXCLUDE patient)) FROM encounters
    UNION ALL SELECT 'observations', patient, list_value(*COLUMNS(* EXCLUDE patient)) FROM observations
)
LEFT JOIN link_duplicate_patients ON patient_id = patient
GROUP BY 1, 2
