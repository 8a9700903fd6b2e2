SELECT condition, quality_measure,
       count(*) AS denominator,
       count(*) FILTER (is_treated) AS numerator,
       count(*) FILTER (has_gap) AS gap_count,
       percent(gap_count, denominator) AS gap_rate_pct,
       percent(numerator, denominator) AS adherence_pct,
       DATE '2024-06-30' AS as_of_date
FROM run_gap_analysis
GROUP BY condition, quality_measure
