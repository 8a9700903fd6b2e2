SELECT n.note_id, patient_id, coalesce(status, 'pending') AS status, attempts, failed_attempts,
       last_reply_id, make_timestamp(epoch_us(replied_at)) AS last_replied_at, has_care_gap
FROM (
    SELECT note_id, patient_id,
           count(reply_id) AS attempts,
           count(*) FILTER (status <> 'ok') AS failed_attempts,
           max(reply_id) AS last_reply_id
    FROM clinical_notes LEFT JOIN parse_abstractions USING (note_id)
    GROUP BY note_id, patient_id
) n
LEFT JOIN parse_abstractions p ON p.reply_id = last_reply_id
LEFT JOIN model_replies r ON r.reply_id = last_reply_id
