SELECT *, CASE WHEN in_note THEN if(in_records, 'both', 'note_only')
               ELSE if(in_records, 'records_only', 'neither') END AS finding
FROM (
    SELECT patient_id, class_name, note_id,
           EXISTS (
               FROM unnest(active_medications_mentioned) AS items(item)
               JOIN unnest(generic_names) AS drugs(drug) ON contains(lower(item), lower(drug))
           ) AS in_note,
           EXISTS (
               FROM stage_medications m
               WHERE m.patient_id = d.patient_id AND days_since_start <= lookback_days
                 AND list_contains(rxnorm_codes, rxnorm_code)
           ) AS in_records
    FROM diagnosed_patients d
    JOIN listed_classes USING (measure_name)
    JOIN (
        SELECT patient_id, note_id, active_medications_mentioned
        FROM parse_abstractions JOIN clinical_notes USING (note_id)
        WHERE status = 'ok'
        QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY note_id DESC, reply_id DESC) = 1
    ) USING (patient_id)
    WHERE measure_name = 'HF_GDMT_GAP'
)
