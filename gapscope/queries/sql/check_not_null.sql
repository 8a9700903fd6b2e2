SELECT *
FROM (
    SELECT table_name, unnest(null_columns) AS column_name,
           patient_id, encounter_id, record_date, code
    FROM raw_rows
)
WHERE column_name IS NOT NULL
