SELECT measure_name, r.patient_id, own.person_id, t.patient_id AS treated_as, last_start_date
FROM run_gap_analysis r
JOIN link_duplicate_patients own ON own.patient_id = r.patient_id
JOIN link_duplicate_patients twin ON twin.person_id = own.person_id
JOIN treated_patients t ON t.patient_id = twin.patient_id AND t.measure_name = quality_measure
WHERE NOT is_treated
QUALIFY row_number() OVER (
    PARTITION BY quality_measure, r.patient_id ORDER BY last_start_date DESC, treated_as
) = 1
