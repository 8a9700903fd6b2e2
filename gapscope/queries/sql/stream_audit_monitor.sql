SELECT CAST(abstracted_ts AS DATE) AS day,
       coalesce(e.model_used, 'unknown') AS model_used,
       count(*) AS entries,
       count(*) FILTER (has_care_gap) AS gaps,
       count(error) AS failures,
       count(*) FILTER (confidence_score < 0.6) AS low_confidence,
       avg(coalesce(confidence_score, 0)) AS avg_confidence
FROM read_audit_log e
WHERE abstracted_ts IS NOT NULL
GROUP BY 1, 2
