WITH covered AS (
    SELECT measure_name, patient_id, class_name, list(DISTINCT day_no ORDER BY day_no) AS days
    FROM (
        SELECT measure_name, patient_id, class_name, unnest(range(
            greatest(med_start_date - DATE '2023-07-01', 0),
            least(coalesce(med_end_date - DATE '2023-07-01', 366), 366)
        )) AS day_no
        FROM stage_medications JOIN listed_drugs USING (rxnorm_code)
        WHERE med_start_date IS NOT NULL
    )
    GROUP BY ALL
)
SELECT measure_name, patient_id, class_name,
       CAST(len(posts) - 2 AS INTEGER) AS covered_days,
       percent(covered_days, 366) AS covered_pct,
       CAST(list_max([posts[i + 1] - posts[i] - 1 FOR i IN range(1, len(posts))]) AS INTEGER)
           AS longest_break_days
FROM (
    SELECT measure_name, patient_id, class_name, [-1] || coalesce(days, []) || [366] AS posts
    FROM diagnosed_patients
    JOIN listed_classes USING (measure_name)
    LEFT JOIN covered USING (measure_name, patient_id, class_name)
)
