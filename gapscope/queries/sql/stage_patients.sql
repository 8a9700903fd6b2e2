SELECT id AS patient_id,
       readable_day(birthdate) AS birth_date,
       CAST(2024 - year(readable_day(birthdate)) AS INTEGER) AS age,
       gender, race, ethnicity, city, state, zip
FROM (
    SELECT id, birthdate, city, state, zip,
           upper(trim(gender, ' ')) AS gender,
           upper(trim(race, ' ')) AS race,
           upper(trim(ethnicity, ' ')) AS ethnicity
    FROM patients
    WHERE id IS NOT NULL AND is_sound_date(birthdate)
)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY birthdate DESC NULLS LAST, gender, race, ethnicity, city, state, zip
) = 1
