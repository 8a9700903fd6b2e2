SELECT id AS encounter_id,
       patient AS patient_id,
       readable_time(start) AS encounter_start_ts,
       readable_time(stop) AS encounter_end_ts,
       readable_day(start) AS encounter_date,
       lower(trim(encounterclass, ' ')) AS encounter_class,
       lower(trim(description, ' ')) AS encounter_description,
       upper(trim(reasoncode, ' ')) AS reason_icd10_code,
       lower(trim(reasondescription, ' ')) AS reason_description,
       payer,
       try_cast(number_text(base_encounter_cost) AS DECIMAL(18, 2)) AS base_encounter_cost,
       try_cast(number_text(total_claim_cost) AS DECIMAL(18, 2)) AS total_claim_cost,
       try_cast(number_text(payer_coverage) AS DECIMAL(18, 2)) AS payer_coverage
FROM encounters
WHERE id IS NOT NULL AND patient IS NOT NULL AND is_sound_date(start) AND is_sound_date(stop)
