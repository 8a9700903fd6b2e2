WITH marked AS (
    SELECT *, coalesce(
        gap_reason <> lag(gap_reason) OVER months
            OR date_diff('month', lag(as_of_date) OVER months, as_of_date) > 1,
        true
    ) AS begins_spell
    FROM dated_registries
    WHERE as_of_date = last_day(as_of_date)
    WINDOW months AS (PARTITION BY patient_id ORDER BY as_of_date)
)
SELECT patient_id,
       min(as_of_date) AS first_snapshot,
       max(as_of_date) AS last_snapshot,
       CAST(count(*) AS INTEGER) AS months,
       gap_reason, has_care_gap,
       max(as_of_date) = DATE '2024-06-30' AS is_current
FROM (
    SELECT *, count_if(begins_spell) OVER (PARTITION BY patient_id ORDER BY as_of_date) AS spell
    FROM marked
)
GROUP BY patient_id, spell, gap_reason, has_care_gap
