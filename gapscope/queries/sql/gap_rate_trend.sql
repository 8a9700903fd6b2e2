SELECT first_day AS month,
       count(patient_id) AS total_patients,
       count(*) FILTER (has_care_gap) AS patients_with_gap,
       percent(patients_with_gap, total_patients) AS gap_rate_pct
FROM (
    SELECT CAST(DATE '2023-07-01' + to_months(CAST(n AS INTEGER)) AS DATE) AS first_day
    FROM range(12) AS months(n)
)
LEFT JOIN dated_registries ON as_of_date = last_day(first_day)
GROUP BY first_day
