SELECT patient AS patient_id,
       encounter AS encounter_id,
       upper(replace(trim(code, ' '), '.', '')) AS icd10_code,
       description AS condition_name,
       readable_day(start) AS onset_date,
       readable_day(stop) AS resolved_date,
       coalesce(stop, '') = '' AS is_active,
       CAST(DATE '2024-06-30' - readable_day(start) AS INTEGER) AS days_since_onset
FROM conditions
WHERE code IS NOT NULL
