SELECT *, coalesce(percent(on_count, on_count + missing_count), 0) AS on_pct
FROM (
    SELECT 'beta_blocker' AS drug_class,
           count(*) FILTER (on_beta_blocker) AS on_count,
           count(*) FILTER (NOT on_beta_blocker) AS missing_count
    FROM patient_table
    UNION ALL
    SELECT 'ace_arb', count(*) FILTER (on_ace_arb), count(*) FILTER (NOT on_ace_arb)
    FROM patient_table
)
