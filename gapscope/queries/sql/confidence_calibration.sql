SELECT CASE WHEN confidence_score IS NULL THEN 'missing'
            WHEN confidence_score < 0.6 THEN 'ambiguous'
            WHEN confidence_score < 0.9 THEN 'reasonable'
            ELSE 'clear' END AS band,
       count(*) AS compared,
       count(*) FILTER (has_care_gap = rule_has_gap) AS agreeing,
       percent(agreeing, compared) AS agreement_pct
FROM latest_abstractions
WHERE has_care_gap IS NOT NULL AND rule_has_gap IS NOT NULL
GROUP BY band
