SELECT c.gender, c.race, c.status,
       count(p.age) AS total_patients,
       count(*) FILTER (has_care_gap) AS gap_count,
       total_patients - gap_count AS treated_count,
       coalesce(percent(gap_count, total_patients), 0) AS gap_rate_pct,
       round(100 - gap_rate_pct, 1) AS adherence_pct,
       coalesce(percent(count(*) FILTER (on_beta_blocker), total_patients), 0) AS beta_blocker_pct,
       coalesce(percent(count(*) FILTER (on_ace_arb), total_patients), 0) AS ace_arb_pct
FROM (
    SELECT DISTINCT gender, race, unnest(['All Patients', 'Care Gap Only', 'On GDMT']) AS status
    FROM (
        SELECT gender, unnest(['All'] || races) AS race
        FROM (SELECT unnest(['All'] || genders) AS gender, races FROM registry_facets)
    )
) c
LEFT JOIN patient_table p
       ON (c.gender = 'All' OR c.gender = p.gender)
      AND (c.race = 'All' OR c.race = p.race)
      AND (c.status = 'All Patients' OR p.has_care_gap = (c.status = 'Care Gap Only'))
GROUP BY c.gender, c.race, c.status
