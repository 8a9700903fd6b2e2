SELECT 'women_with_gap' AS selection, * FROM patient_table
WHERE gender = 'F' AND age BETWEEN 50 AND 80 AND has_care_gap
UNION ALL
SELECT 'white_treated', * FROM patient_table WHERE race = 'white' AND NOT has_care_gap
UNION ALL
SELECT 'seniors_in_state', * FROM patient_table WHERE state = 'VR' AND age BETWEEN 65 AND 120
