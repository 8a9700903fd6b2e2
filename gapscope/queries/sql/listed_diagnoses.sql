-- Each measure's diagnosis codes, without dots.
SELECT DISTINCT measure_name, replace(unnest(icd10_codes), '.', '') AS icd10_code
FROM quality_measures
