SELECT gap_reason,
       count(*) AS patients,
       CAST(row_number() OVER (ORDER BY count(*) DESC, gap_reason) AS INTEGER) AS position
FROM patient_table
WHERE has_care_gap
GROUP BY gap_reason
