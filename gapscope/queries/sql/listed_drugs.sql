-- Each measure's drug codes, by class.
SELECT DISTINCT measure_name, lookback_days, class_name, unnest(rxnorm_codes) AS rxnorm_code
FROM listed_classes
