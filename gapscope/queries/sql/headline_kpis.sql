SELECT quality_measure,
       count(*) AS total_patients,
       count(*) FILTER (is_treated) AS treated_count,
       count(*) FILTER (has_gap) AS gap_count,
       percent(gap_count, total_patients) AS gap_rate_pct,
       round(100 - gap_rate_pct, 1) AS adherence_pct
FROM run_gap_analysis
GROUP BY quality_measure
