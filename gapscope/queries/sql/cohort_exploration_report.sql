SELECT section, segment,
       count(*) AS patients,
       count(*) FILTER (has_care_gap) AS gap_count,
       percent(gap_count, count(*)) AS gap_rate_pct,
       percent(sum(age), 100 * count(age)) AS mean_age
FROM (
    SELECT age, has_care_gap,
           unnest(['overall', 'status', 'reason', 'gender', 'race']) AS section,
           unnest(['all', if(has_care_gap, 'gap', 'treated'), gap_reason, gender, race]) AS segment
    FROM gap_registry_all_classes
)
WHERE segment IS NOT NULL
GROUP BY section, segment
