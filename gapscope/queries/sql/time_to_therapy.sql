WITH onsets AS (
    SELECT measure_name, patient_id, min(condition_start_date) AS onset
    FROM stage_conditions
    JOIN listed_diagnoses USING (icd10_code)
    JOIN diagnosed_patients USING (measure_name, patient_id)
    GROUP BY ALL
), waits AS (
    SELECT measure_name, (
        SELECT CAST(min(med_start_date) - onset AS INTEGER)
        FROM stage_medications m JOIN listed_drugs l USING (rxnorm_code)
        WHERE m.patient_id = o.patient_id AND l.measure_name = o.measure_name
          AND med_start_date BETWEEN onset AND DATE '2024-06-30'
    ) AS wait
    FROM onsets o
    WHERE onset BETWEEN DATE '2021-07-01' AND DATE '2024-06-30'
)
SELECT measure_name,
       count(*) AS new_patients,
       count(wait) AS started,
       count(*) FILTER (wait <= 90) AS started_within_90_days,
       list_sort(list(wait))[(count(wait) + 1) // 2] AS median_wait_days,
       list_sort(list(wait))[(9 * count(wait) + 9) // 10] AS p90_wait_days
FROM waits
GROUP BY measure_name
