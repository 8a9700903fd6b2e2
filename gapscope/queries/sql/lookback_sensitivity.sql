SELECT measure_name, trial AS lookback_days,
       count(patient_id) AS denominator,
       count(*) FILTER (is_treated) AS treated,
       count(*) FILTER (is_off_target) AS in_breach,
       count(patient_id) FILTER (NOT is_treated OR is_off_target) AS gap_count,
       percent(gap_count, denominator) AS gap_rate_pct
FROM (
    SELECT t.measure_name, trial, patient_id,
           EXISTS (FROM stage_medications m JOIN listed_drugs l USING (rxnorm_code)
                   WHERE m.patient_id = d.patient_id AND l.measure_name = t.measure_name
                     AND days_since_start <= trial) AS is_treated,
           EXISTS (FROM judged_readings r
                   WHERE r.patient_id = d.patient_id AND r.measure_name = t.measure_name
                     AND is_breach
                     AND observation_date >= DATE '2024-06-30' - trial) AS is_off_target
    FROM (SELECT measure_name, unnest([90, 180, 365, 730]) AS trial FROM quality_measures) t
    LEFT JOIN diagnosed_patients d ON d.measure_name = t.measure_name
)
GROUP BY measure_name, trial
