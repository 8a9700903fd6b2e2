SELECT patient AS patient_id,
       encounter AS encounter_id,
       readable_day("date") AS observation_date,
       upper(trim(code, ' ')) AS loinc_code,
       lower(trim(description, ' ')) AS observation_name,
       "value" AS observation_value_raw,
       try_cast(number_text("value") AS DECIMAL(10, 4)) AS observation_value_numeric,
       lower(trim(units, ' ')) AS units,
       lower(trim("type", ' ')) AS observation_type
FROM observations
WHERE patient IS NOT NULL AND code IS NOT NULL AND is_sound_date("date")
