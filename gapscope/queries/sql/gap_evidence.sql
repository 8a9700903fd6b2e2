SELECT patient_id, gap_reason,
       count(rxnorm_code) AS total_medications,
       count(*) FILTER (rxnorm_code IN ('866511', '854901', '200031', '29046', '214354', '18867'))
           AS target_medications,
       target_medications > 0 AS needs_review
FROM gap_registry_all_classes LEFT JOIN stage_medications USING (patient_id)
WHERE has_care_gap
GROUP BY patient_id, gap_reason
