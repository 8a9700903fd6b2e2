SELECT table_name,
       count(is_dropped) AS raw_rows,
       count(*) FILTER (is_dropped) AS dropped_rows,
       count(*) FILTER (NOT is_dropped AND NOT is_sound) AS rejected_rows,
       if(table_name = 'patients', count(accepted) - count(DISTINCT accepted), 0)
           AS superseded_rows,
       count(accepted) - superseded_rows AS staged_rows,
       count(accepted) FILTER (NOT is_known) AS orphan_rows,
       count(DISTINCT accepted) FILTER (NOT is_known) AS orphan_patients
FROM (
    SELECT unnest(['patients', 'conditions', 'medications', 'encounters', 'observations'])
        AS table_name
)
LEFT JOIN (
    SELECT *,
           if(NOT is_dropped AND is_sound, patient_id, NULL) AS accepted,
           patient_id IN (SELECT patient_id FROM stage_patients) AS is_known
    FROM raw_rows
) USING (table_name)
GROUP BY table_name
