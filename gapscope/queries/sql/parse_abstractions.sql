WITH texts AS (
    SELECT *, stripped(reply_text) AS text FROM model_replies
), bodies AS (
    SELECT *, if(
        text LIKE '```%', regexp_extract(text, '(?s)^```(?:json)?(.*?)(?:```|$)', 1), text
    ) AS block, stripped(block) AS body
    FROM texts
), answers AS (
    SELECT reply_id, note_id,
           call_error IS NOT NULL OR reply_text IS NULL AS call_failed,
           if(call_failed, NULL, strict_object(body)) AS j,
           CASE WHEN call_failed THEN coalesce(call_error, 'no reply')
                WHEN j IS NULL THEN 'JSON parse error' END AS error
    FROM bodies
)
SELECT reply_id, note_id,
       CASE WHEN call_failed THEN 'api_error' WHEN j IS NULL THEN 'parse_error'
            ELSE 'ok' END AS status,
       as_flag(j -> 'has_qualifying_diagnosis') AS has_qualifying_diagnosis,
       as_texts(j -> 'qualifying_icd10_codes_found') AS qualifying_icd10_codes_found,
       as_texts(j -> 'active_medications_mentioned') AS active_medications_mentioned,
       as_texts(j -> 'medications_explicitly_discontinued') AS medications_explicitly_discontinued,
       as_labs(j -> 'lab_values_found') AS lab_values_found,
       as_flag(j -> 'has_care_gap') AS has_care_gap,
       CASE status WHEN 'ok' THEN as_text(j -> 'gap_reason') WHEN 'api_error' THEN 'API error'
            ELSE 'Parse error — model returned non-JSON' END AS gap_reason,
       if(status = 'ok', as_number(j -> 'confidence_score'), 0) AS confidence_score,
       if(status = 'ok', as_text(j -> 'evidence_quote'), '') AS evidence_quote,
       CASE status WHEN 'ok' THEN as_text(j -> 'abstractor_notes')
            WHEN 'api_error' THEN 'Error: ' || error ELSE error END AS abstractor_notes,
       error
FROM answers
