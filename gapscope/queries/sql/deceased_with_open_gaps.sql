SELECT patient_id, min(readable_day(deathdate)) AS death_date, gap_count, gap_measures
FROM patient_gap_burden JOIN patients ON id = patient_id
GROUP BY ALL
HAVING death_date <= DATE '2024-06-30'
