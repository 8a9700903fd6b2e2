SELECT quality_measure,
       row_number() OVER (
           PARTITION BY quality_measure ORDER BY has_gap DESC, patient_id
       ) AS position,
       patient_id, has_gap, gap_reason
FROM run_gap_analysis
