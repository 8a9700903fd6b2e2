-- The dashboard's default view of the lenient registry.
SELECT patient_id, age, gender, race, state, on_beta_blocker, on_ace_arb, has_care_gap, gap_reason
FROM gap_registry_lenient
WHERE age IS NOT NULL
