SELECT gender, race, has_care_gap, count(*) AS patients
FROM gap_registry_all_classes
GROUP BY ALL
