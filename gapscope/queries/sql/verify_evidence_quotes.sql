SELECT reply_id, note_id,
       CASE WHEN coalesce(loose_quote, '') = '' THEN 'no_quote'
            WHEN contains(note, evidence_quote) THEN 'verbatim'
            WHEN contains(loose_note, loose_quote) THEN 'loose'
            ELSE 'not_found' END AS verdict,
       CAST(if(verdict = 'verbatim', strpos(note, evidence_quote), NULL) AS INTEGER)
           AS quote_position
FROM (
    SELECT reply_id, note_id, evidence_quote, coalesce(clinical_note, '') AS note,
           trim(regexp_replace(lower(evidence_quote), '[ \t\n\r]+', ' ', 'g'), ' ') AS loose_quote,
           trim(regexp_replace(lower(note), '[ \t\n\r]+', ' ', 'g'), ' ') AS loose_note
    FROM parse_abstractions LEFT JOIN clinical_notes USING (note_id)
    WHERE status = 'ok'
)
