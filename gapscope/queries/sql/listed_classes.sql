-- Each measure's drug classes.
SELECT measure_name, lookback_days, drugs.class_name, drugs.rxnorm_codes, drugs.generic_names
FROM (SELECT measure_name, lookback_days, unnest(drug_classes) AS drugs FROM quality_measures)
