SELECT l.measure_name, c.icd10_code,
       count(DISTINCT c.patient_id) AS patients,
       count(DISTINCT c.patient_id) FILTER (d.patient_id IS NULL) AS missed_patients
FROM stage_conditions c
JOIN listed_diagnoses l ON left(l.icd10_code, 3) = left(c.icd10_code, 3)
LEFT JOIN diagnosed_patients d ON d.measure_name = l.measure_name AND d.patient_id = c.patient_id
WHERE is_active AND length(c.icd10_code) >= 3
  AND NOT EXISTS (
      FROM listed_diagnoses x WHERE x.measure_name = l.measure_name AND x.icd10_code = c.icd10_code
  )
GROUP BY ALL
