SELECT run_day AS as_of_date,
       count(patient_id) AS total_patients,
       count(*) FILTER (has_care_gap) AS patients_with_gap,
       percent(patients_with_gap, total_patients) AS gap_rate_pct,
       (SELECT count(*) FROM read_audit_log
        WHERE coalesce(CAST(abstracted_ts AS DATE) <= run_day, true)) AS audit_entries
FROM (SELECT unnest([DATE '2024-06-28', DATE '2024-06-29', DATE '2024-06-30']) AS run_day)
LEFT JOIN dated_registries r ON r.as_of_date = run_day
GROUP BY run_day
