SELECT patient_id,
       count(*) AS measure_count,
       count(*) FILTER (has_gap) AS gap_count,
       count(*) FILTER (NOT is_treated) AS untreated_count,
       list(quality_measure ORDER BY quality_measure) FILTER (has_gap) AS gap_measures,
       (SELECT max(encounter_date) FROM stage_encounters e
        WHERE e.patient_id = r.patient_id AND encounter_date <= DATE '2024-06-30') AS last_seen
FROM run_gap_analysis r
GROUP BY patient_id
HAVING bool_or(has_gap)
