SELECT quality_measure, has_gap,
       count(*) AS patients,
       CAST(sum(coalesce(e.total_encounters, 0)) AS BIGINT) AS total_encounters,
       CAST(sum(coalesce(e.ed_count, 0)) AS BIGINT) AS ed_count,
       CAST(sum(coalesce(e.inpatient_count, 0)) AS BIGINT) AS inpatient_count,
       CAST(sum(coalesce(e.total_cost, 0)) AS DECIMAL(28, 2)) AS total_cost,
       avg(coalesce(e.total_cost, 0)) AS cost_per_patient
FROM run_gap_analysis
LEFT JOIN encounter_summary e USING (patient_id)
WHERE patient_id IN (SELECT patient_id FROM stage_patients)
GROUP BY quality_measure, has_gap
