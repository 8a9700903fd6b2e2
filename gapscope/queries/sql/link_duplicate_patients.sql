WITH RECURSIVE claims AS (
    SELECT DISTINCT id, min(id) OVER (PARTITION BY kind, claim) AS first_holder
    FROM (
        SELECT id, unnest([1, 2, 3]) AS kind, unnest([ssn, drivers, passport]) AS claim
        FROM patients WHERE id IS NOT NULL
    )
    WHERE regexp_matches(claim, '[1-9]')
), links AS (
    SELECT id AS one, first_holder AS other FROM claims
    UNION SELECT first_holder, id FROM claims
), reached AS (
    SELECT DISTINCT id AS patient_id, id AS origin FROM patients WHERE id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links ON one = patient_id WHERE origin < other
)
SELECT patient_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS linked_ids
FROM reached
GROUP BY patient_id
