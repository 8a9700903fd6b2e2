WITH usual AS (
    SELECT patient AS patient_id, provider
    FROM encounters
    WHERE id IS NOT NULL AND provider IS NOT NULL
      AND readable_day(start) BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
    GROUP BY patient, provider
    QUALIFY row_number() OVER (
        PARTITION BY patient
        ORDER BY count(DISTINCT id) DESC, max(readable_day(start)) DESC, provider
    ) = 1
), scores AS (
    SELECT quality_measure, provider,
           count(*) AS total,
           count(*) FILTER (has_gap) AS gap_count,
           percent(gap_count, total) AS gap_rate_pct
    FROM run_gap_analysis LEFT JOIN usual USING (patient_id)
    GROUP BY quality_measure, provider
)
SELECT quality_measure, coalesce(s.provider, 'unattributed') AS provider,
       total AS patients, gap_count, gap_rate_pct,
       CASE WHEN s.provider IS NOT NULL THEN CAST(rank() OVER (
           PARTITION BY quality_measure, s.provider IS NULL ORDER BY gap_rate_pct
       ) AS INTEGER) END AS rate_rank
FROM scores s
