SELECT measure_name,
       count(*) AS patients,
       count(*) - count(rule_has_gap) AS unmatched,
       count(rule_has_gap) FILTER (has_care_gap IS NULL) AS no_verdict,
       count(*) FILTER (has_care_gap AND rule_has_gap) AS both_gap,
       count(*) FILTER (NOT has_care_gap AND NOT rule_has_gap) AS both_clear,
       count(*) FILTER (has_care_gap AND NOT rule_has_gap) AS note_only_gap,
       count(*) FILTER (NOT has_care_gap AND rule_has_gap) AS rule_only_gap,
       percent(both_gap + both_clear, count(*) - unmatched - no_verdict) AS agreement_pct
FROM latest_abstractions
GROUP BY measure_name
