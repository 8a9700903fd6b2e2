SELECT patient_id, total_encounters, last_encounter_date, encounters_last_12m,
       has_qualifying_encounter, total_cost
FROM encounter_summary
