SELECT all_classes, lenient, configured, ad_hoc, active_therapy,
       count(*) AS patients,
       min(patient_id) AS first_patient_id,
       least(all_classes, lenient, configured, ad_hoc, active_therapy)
           = greatest(all_classes, lenient, configured, ad_hoc, active_therapy) AS all_agree
FROM (
    SELECT patient_id,
           CASE COLUMNS(* EXCLUDE (patient_id)) WHEN true THEN 'gap' WHEN false THEN 'ok'
                ELSE 'out' END
    FROM (SELECT patient_id, has_care_gap AS all_classes FROM gap_registry_all_classes)
    FULL JOIN (SELECT patient_id, has_care_gap AS lenient FROM gap_registry_lenient)
        USING (patient_id)
    FULL JOIN (
        SELECT patient_id, has_gap AS configured FROM run_gap_analysis
        WHERE quality_measure = 'HF_GDMT_GAP'
    ) USING (patient_id)
    FULL JOIN (SELECT patient_id, has_gap AS ad_hoc FROM gap_flags) USING (patient_id)
    FULL JOIN (SELECT patient_id, has_care_gap AS active_therapy FROM gap_registry_active_therapy)
        USING (patient_id)
)
WHERE patient_id IS NOT NULL
GROUP BY all_classes, lenient, configured, ad_hoc, active_therapy
