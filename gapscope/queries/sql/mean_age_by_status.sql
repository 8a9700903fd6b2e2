SELECT segment = 'gap' AS has_care_gap, r.patients, mean_age
FROM cohort_exploration_report r
WHERE section = 'status'
