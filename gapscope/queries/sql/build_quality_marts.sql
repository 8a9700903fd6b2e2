SELECT count(*) AS total_patients_in_cohort,
       count(*) FILTER (NOT has_care_gap) AS patients_on_full_gdmt,
       count(*) FILTER (has_care_gap) AS patients_with_gap,
       count(*) FILTER (missing_beta_blocker) AS missing_beta_blocker_count,
       count(*) FILTER (missing_ace_arb) AS missing_ace_arb_count,
       count(*) FILTER (on_beta_blocker) AS on_beta_blocker_count,
       count(*) FILTER (on_ace_arb) AS on_ace_arb_count,
       percent(patients_with_gap, count(*)) AS gap_rate_pct,
       percent(patients_on_full_gdmt, count(*)) AS gdmt_adherence_pct,
       percent(on_beta_blocker_count, count(*)) AS beta_blocker_rate_pct,
       percent(on_ace_arb_count, count(*)) AS ace_arb_rate_pct,
       count(*) FILTER (gender = 'M') AS male_patients,
       count(*) FILTER (gender = 'F') AS female_patients,
       avg(age) AS avg_patient_age,
       DATE '2024-06-30' AS as_of_date
FROM gap_registry_all_classes
