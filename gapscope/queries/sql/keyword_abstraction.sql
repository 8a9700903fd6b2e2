WITH sentences AS (
    SELECT note_id, unnest(parts) AS sentence, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT note_id, string_split(
            regexp_replace(clinical_note, '\.([\s\v]|$)', chr(10) || '\1', 'g'), chr(10)
        ) AS parts
        FROM clinical_notes
    )
), quotes AS (
    SELECT note_id, arg_min(sentence, place) AS quote
    FROM sentences
    WHERE mentions(sentence, 'heart failure|HF')
      AND NOT mentions(sentence, 'no|suspected|ruled out|family')
    GROUP BY note_id
), drugs AS (
    SELECT note_id, drug, bool_or(mentions(sentence, 'stopped|discontinued')) AS is_stopped
    FROM sentences
    JOIN (
        SELECT unnest(generic_names) AS drug FROM listed_classes WHERE measure_name = 'HF_GDMT_GAP'
    ) ON if(contains(lower(sentence), lower(drug)), mentions(sentence, regexp_escape(drug)), false)
    GROUP BY note_id, drug
), lists AS (
    SELECT note_id, patient_id, any_value(quote) AS quote,
           coalesce(list(drug ORDER BY drug) FILTER (NOT is_stopped), []) AS active_drugs,
           coalesce(list(drug ORDER BY drug) FILTER (is_stopped), []) AS discontinued_drugs
    FROM clinical_notes LEFT JOIN quotes USING (note_id) LEFT JOIN drugs USING (note_id)
    GROUP BY note_id, patient_id
)
SELECT note_id, patient_id, quote IS NOT NULL AS has_qualifying_diagnosis,
       active_drugs, discontinued_drugs,
       quote IS NOT NULL AND EXISTS (
           FROM listed_classes
           WHERE measure_name = 'HF_GDMT_GAP' AND NOT list_has_any(generic_names, active_drugs)
       ) AS has_care_gap,
       coalesce(stripped(quote), '') AS evidence_quote
FROM lists
