SELECT *, CAST(
    row_number() OVER (PARTITION BY dimension ORDER BY gap_rate_pct, segment) AS INTEGER
) AS position
FROM (
    SELECT dimension, segment,
           count(*) FILTER (has_care_gap) AS gap_count,
           count(*) AS total,
           percent(gap_count, total) AS gap_rate_pct
    FROM (
        SELECT unnest(['gender', 'race']) AS dimension, unnest([gender, race]) AS segment,
               has_care_gap
        FROM patient_table
    )
    WHERE segment IS NOT NULL
    GROUP BY dimension, segment
)
