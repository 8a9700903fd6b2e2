SELECT count(*) AS total_abstractions,
       count(*) FILTER (has_care_gap) AS gaps_identified,
       percent(gaps_identified, total_abstractions) AS gap_rate_pct,
       CAST(round(CAST(avg(coalesce(confidence_score, 0)) AS DECIMAL(30, 11)), 3) AS DOUBLE)
           AS avg_confidence_score,
       count(*) FILTER (confidence_score < 0.6) AS low_confidence_flags,
       coalesce(last(abstracted_at ORDER BY line_no), '') AS last_abstracted_at
FROM read_audit_log
