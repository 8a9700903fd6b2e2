SELECT patient AS patient_id,
       encounter AS encounter_id,
       readable_day(start) AS condition_start_date,
       readable_day(stop) AS condition_end_date,
       upper(trim(code, ' ')) AS icd10_code_raw,
       replace(upper(trim(code, ' ')), '.', '') AS icd10_code,
       description AS condition_description,
       stop IS NULL OR readable_day(stop) > DATE '2024-06-30' AS is_active
FROM conditions
WHERE patient IS NOT NULL AND code IS NOT NULL AND is_sound_date(start) AND is_sound_date(stop)
