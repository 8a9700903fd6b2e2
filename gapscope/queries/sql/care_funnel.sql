SELECT stage_no, stage, reached AS patients, percent(reached, diagnosed) AS pct_of_first
FROM (
    SELECT unnest([1, 2, 3]) AS stage_no,
           unnest(['HF Diagnosed', 'Qualifying Encounter', 'Receiving Full GDMT']) AS stage,
           unnest([
               count(*),
               count(*) FILTER (has_qualifying_encounter),
               count(*) FILTER (NOT has_care_gap)
           ]) AS reached,
           count(*) AS diagnosed
    FROM gap_registry_lenient
)
