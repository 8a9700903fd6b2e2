SELECT patient AS patient_id,
       encounter AS encounter_id,
       code AS rxnorm_code,
       description AS medication_name,
       readable_day(start) AS start_date,
       readable_day(stop) AS stop_date,
       coalesce(stop, '') = '' AS is_active,
       CAST(DATE '2024-06-30' - readable_day(start) AS INTEGER) AS days_since_start
FROM medications
WHERE code IS NOT NULL
