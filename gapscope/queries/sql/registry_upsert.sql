SELECT quality_measure, patient_id,
       CASE WHEN a.as_of IS NULL THEN 'inserted' WHEN b.as_of IS NULL THEN 'deleted'
            ELSE 'updated' END AS change,
       a.gap_reason AS old_gap_reason,
       b.gap_reason AS new_gap_reason,
       coalesce(a.has_gap AND NOT b.has_gap, false) AS gap_closed
FROM (FROM dated_verdicts WHERE as_of = DATE '2024-03-31') a
FULL JOIN (FROM dated_verdicts WHERE as_of = DATE '2024-06-30') b
    USING (quality_measure, patient_id)
WHERE a.gap_reason IS DISTINCT FROM b.gap_reason
