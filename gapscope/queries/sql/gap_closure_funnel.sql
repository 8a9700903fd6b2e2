WITH snapshots AS (
    SELECT as_of, patient_id,
           EXISTS (FROM lenient_encounters e WHERE e.patient_id = d.patient_id
                   AND encounter_date BETWEEN as_of - 365 AND as_of) AS seen,
           EXISTS (FROM lenient_medications m WHERE m.patient_id = d.patient_id
                   AND start_date BETWEEN as_of - 365 AND as_of
                   AND rxnorm_code IN ('866511', '854901', '200031'))
           AND EXISTS (FROM lenient_medications m WHERE m.patient_id = d.patient_id
                       AND start_date BETWEEN as_of - 365 AND as_of
                       AND rxnorm_code IN ('29046', '214354', '18867', '49276')) AS treated
    FROM (
        SELECT DISTINCT as_of, patient_id
        FROM (
            SELECT *, unnest([DATE '2023-12-31', DATE '2024-06-30']) AS as_of
            FROM lenient_conditions
        )
        WHERE is_active AND coalesce(onset_date <= as_of, true)
          AND icd10_code IN ('I500', 'I501', 'I509', 'I5020', 'I5030')
    ) d
)
SELECT stage_no, stage, reached AS patients, percent(reached, diagnosed) AS pct_of_first
FROM (
    SELECT unnest([1, 2, 3, 4]) AS stage_no,
           unnest(['Diagnosed', 'Qualifying Encounter', 'On Therapy', 'Gap Closed']) AS stage,
           unnest([
               count(*),
               count(*) FILTER (a.seen),
               count(*) FILTER (a.seen AND a.treated),
               count(*) FILTER (a.seen AND a.treated AND NOT b.treated)
           ]) AS reached,
           count(*) AS diagnosed
    FROM snapshots a
    LEFT JOIN snapshots b ON b.patient_id = a.patient_id AND b.as_of = DATE '2023-12-31'
    WHERE a.as_of = DATE '2024-06-30'
)
