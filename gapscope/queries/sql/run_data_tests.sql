SELECT test_name, failures, failures = 0 AS passed
FROM (
    SELECT 'not_null:' || tested AS test_name, count(column_name) AS failures
    FROM (SELECT unnest([
        'patients.id', 'patients.birthdate', 'patients.gender', 'encounters.id',
        'encounters.patient', 'conditions.patient', 'conditions.code', 'medications.patient',
        'medications.code', 'observations.patient', 'observations.code'
    ]) AS tested)
    LEFT JOIN check_not_null ON tested = table_name || '.' || column_name
    GROUP BY tested
    UNION ALL
    SELECT 'unique:patients.id', count(*) FROM check_unique_ids WHERE table_name = 'patients'
    UNION ALL
    SELECT 'unique:encounters.id', count(*) FROM check_unique_ids WHERE table_name = 'encounters'
    UNION ALL
    SELECT 'no_duplicate_patients', count(*)
    FROM (SELECT 1 FROM stage_patients GROUP BY patient_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'valid_icd10_codes', count(*) FROM check_icd10_format
    UNION ALL
    SELECT 'gap_flag_logic', count(*) FROM gap_registry_all_classes
    WHERE has_care_gap <> (missing_beta_blocker OR missing_ace_arb)
)
