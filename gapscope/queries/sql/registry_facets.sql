SELECT coalesce(list_sort(list_distinct(list(gender))), []) AS genders,
       coalesce(list_sort(list_distinct(list(race))), []) AS races,
       min(age) AS min_age,
       max(age) AS max_age
FROM gap_registry_lenient
