SELECT count(*) AS total_patients,
       count(*) FILTER (has_hf_diagnosis) AS diagnosed_patients,
       count(*) FILTER (is_receiving_gdmt) AS patients_on_gdmt,
       count(*) FILTER (has_care_gap) AS patients_with_gap,
       percent(patients_with_gap, total_patients) AS gap_rate_pct,
       percent(patients_on_gdmt, total_patients) AS gdmt_adherence_pct,
       DATE '2024-06-30' AS as_of_date
FROM gap_registry_active_therapy
