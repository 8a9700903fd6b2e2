SELECT DISTINCT * EXCLUDE (cell)
FROM (
    SELECT unnest(['BETA-?blocker', '^(vr|kl)$', '^7[0-9]$', '']) AS pattern, *
    FROM (
        SELECT *, unnest([
            patient_id, age::VARCHAR, gender, race, state, on_beta_blocker::VARCHAR,
            on_ace_arb::VARCHAR, has_care_gap::VARCHAR, gap_reason
        ]) AS cell
        FROM patient_table
    )
)
WHERE regexp_matches(cell, pattern, 'i')
