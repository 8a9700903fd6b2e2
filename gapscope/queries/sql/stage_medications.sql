SELECT patient AS patient_id,
       encounter AS encounter_id,
       readable_day(start) AS med_start_date,
       readable_day(stop) AS med_end_date,
       upper(trim(code, ' ')) AS rxnorm_code,
       lower(trim(description, ' ')) AS medication_name,
       stop IS NULL OR readable_day(stop) > DATE '2024-06-30' AS is_active,
       CAST(DATE '2024-06-30' - readable_day(start) AS INTEGER) AS days_since_start
FROM medications
WHERE patient IS NOT NULL AND code IS NOT NULL AND is_sound_date(start) AND is_sound_date(stop)
