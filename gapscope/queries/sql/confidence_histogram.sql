SELECT band,
       count(line_no) AS abstractions,
       percent(abstractions, any_value(total)) AS share_pct
FROM (
    SELECT unnest(['ambiguous', 'reasonable', 'clear', 'missing']) AS band, count(*) AS total
    FROM read_audit_log
)
LEFT JOIN (
    SELECT line_no, CASE WHEN confidence_score IS NULL THEN 'missing'
                         WHEN confidence_score < 0.6 THEN 'ambiguous'
                         WHEN confidence_score < 0.9 THEN 'reasonable'
                         ELSE 'clear' END AS band
    FROM read_audit_log
) USING (band)
GROUP BY band
