SELECT id AS patient_id,
       "first" || ' ' || "last" AS full_name,
       gender, race, ethnicity, state, zip, birthdate,
       CAST(2024 - year(readable_day(birthdate)) AS INTEGER) AS age
FROM patients
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY birthdate, full_name, gender, race, ethnicity, state, zip
) = 1
